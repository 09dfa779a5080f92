SELECT sop_instance_uid, coalesce(in_parts, whole) AS acquired_at,
       date_trunc('second', acquired_at) AS acquired_second,
       CASE WHEN in_parts IS NOT NULL THEN 'date_and_time' WHEN whole IS NOT NULL THEN 'datetime' END
           AS time_source
FROM raw_instances
LEFT JOIN (
    SELECT payload_id, max(as_datetime) FILTER (path = '0008002A') AS whole,
           max(as_date) FILTER (path = '00080022') + max(as_time) FILTER (path = '00080032') AS in_parts
    FROM firsts
    GROUP BY ALL
) ON payload_id = md5(dicom_payload)
