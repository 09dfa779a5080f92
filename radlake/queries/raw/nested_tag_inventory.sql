SELECT upper(path) AS tag_path, (len(items) + 1)::INT AS nesting_depth, count(*) AS occurrences,
       count(DISTINCT sop_instance_uid) AS instance_count
FROM raw_instances JOIN nodes ON payload_id = md5(dicom_payload)
WHERE len(items) > 0
GROUP BY ALL
