SELECT sop_instance_uid, study_instance_uid, series_instance_uid, _ingestion_timestamp, protocol_name,
       if(count(DISTINCT side) OVER (PARTITION BY sop_instance_uid) = 2, 'resent', side) AS origin
FROM (
    SELECT study_instance_uid, series_instance_uid, sop_instance_uid, dicom_payload, _ingestion_timestamp,
           'existing' AS side
    FROM raw_instances
    UNION ALL
    SELECT study_written, series_written, sop_written, line_text, landed_at, 'new' FROM landed WHERE is_loaded
)
LEFT JOIN payload_fields ON payload_id = md5(dicom_payload)
QUALIFY 1 = row_number() OVER (
    PARTITION BY sop_instance_uid
    ORDER BY _ingestion_timestamp DESC, dicom_payload DESC, study_instance_uid DESC, series_instance_uid DESC
)
