SELECT modality, hour(started)::INT AS utc_hour, count(*) AS study_count,
       count(DISTINCT started::DATE) AS active_days
FROM (
    SELECT modality, study_instance_uid,
           min(acquisition_date + acquired_second
               - to_hours(utc_offset::INT // 100) - to_minutes(utc_offset::INT % 100)) AS started
    FROM archive
    WHERE regexp_full_match(utc_offset, '[+-](0\d|1[0-4])[0-5]\d')
    GROUP BY ALL
)
WHERE started IS NOT NULL
GROUP BY ALL
