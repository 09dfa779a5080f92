SELECT full_table_name,
       arg_min(field_name, (study, field_name)) FILTER (study > 0) AS study_column,
       arg_min(field_name, (series, field_name)) FILTER (series > 0) AS series_column,
       arg_min(field_name, (sop, field_name)) FILTER (sop > 0) AS sop_column,
       coalesce(
           first(field_name ORDER BY payload NULLS LAST, field_name) FILTER (field_type = 'variant'),
           first(field_name ORDER BY payload, field_name) FILTER (field_type = 'string' AND payload > 0)
       ) AS payload_column,
       max(field_type) FILTER (field_type = 'variant' OR field_type = 'string' AND payload > 0) AS payload_type
FROM (
    SELECT *, lower(field_name) AS name,
           list_position(['study_instance_uid', 'study_uid', 'studyinstanceuid', 'studyuid'], name) AS study,
           list_position(['series_instance_uid', 'series_uid', 'seriesinstanceuid', 'seriesuid'], name) AS series,
           list_position(['sop_instance_uid', 'sop_uid', 'instance_uid', 'sopinstanceuid'], name) AS sop,
           list_position(['dicom_payload', 'payload', 'metadata', 'dicom_json', 'dicom_metadata'], name) AS payload
    FROM table_columns
)
GROUP BY ALL
