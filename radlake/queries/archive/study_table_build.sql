SELECT study_instance_uid, min(study_date) AS study_date,
       list_sort(list_distinct(list(modality))) AS modalities,
       list_sort(list_distinct(list(station_name))) AS stations,
       count(*) AS series_count, coalesce(sum(instance_count), 0)::BIGINT AS instance_count,
       count(contrast_bolus_agent) > 0 AS has_contrast,
       count(*) FILTER (series_type = 'volumetric') AS volumetric_series,
       min(slice_thickness) FILTER (series_type = 'volumetric') AS min_slice_thickness,
       max(ctdi_vol) FILTER (series_type = 'volumetric') AS max_ctdi_vol
FROM classified_archive
GROUP BY study_instance_uid
