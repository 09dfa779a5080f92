SELECT study_count, count(*) AS patient_count, median(total) AS median_dlp,
       quantile_cont(total, 0.95) AS p95_dlp, max(total) AS max_dlp
FROM (
    SELECT sum(dlp) AS total, count(DISTINCT study_instance_uid) AS study_count
    FROM dose_events
    WHERE patient_id <> '' AND dlp IS NOT NULL
    GROUP BY patient_id
)
GROUP BY ALL
