SELECT modality, sop_class_uid,
       if(sop_class_uid SIMILAR TO '\Q1.2.840.10008.5.1.4.1.1.\E(2\.1|2\.2|4\.1|4\.4|128\.1)', 'enhanced', 'classic')
           AS iod_family,
       count(*) AS instance_count, count(DISTINCT (study_instance_uid, series_instance_uid)) AS series_count,
       count(*) - count(slice_thickness) AS rows_without_thickness
FROM instances
GROUP BY ALL
