SELECT upper(path) AS tag_id, vr, count(*) AS checked_values, count(*) FILTER (unreadable) AS invalid_values,
       min(written) FILTER (unreadable) AS first_invalid
FROM raw_instances
JOIN (
    SELECT *, CASE WHEN vr IN ('DS', 'FD', 'FL') THEN as_double IS NULL WHEN vr IN ('IS', 'US') THEN as_int IS NULL
                   WHEN vr = 'DA' THEN as_date IS NULL WHEN vr = 'TM' THEN as_time IS NULL
                   WHEN vr = 'DT' THEN as_datetime IS NULL END AS unreadable
    FROM firsts
    WHERE len(items) = 0 AND written IS NOT NULL
) ON payload_id = md5(dicom_payload)
WHERE unreadable IS NOT NULL
GROUP BY ALL
