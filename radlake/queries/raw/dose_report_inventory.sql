SELECT study_instance_uid, count(DISTINCT sop_instance_uid) FILTER (modality = 'CT') AS ct_instances,
       count(DISTINCT sop_instance_uid) FILTER (report = '67') AS xray_reports,
       count(DISTINCT sop_instance_uid) FILTER (report = '68') AS tracer_reports,
       count(DISTINCT sop_instance_uid) FILTER (report IN ('33', '22')) AS other_reports,
       ct_instances > 0 AND xray_reports = 0 AS missing_dose_report
FROM (
    SELECT *, if(modality = 'SR', regexp_extract(sop_class_uid, '^\Q1.2.840.10008.5.1.4.1.1.88.\E(\d+)$', 1), '')
        AS report
    FROM instances
)
GROUP BY study_instance_uid
HAVING ct_instances + xray_reports + tracer_reports + other_reports > 0
