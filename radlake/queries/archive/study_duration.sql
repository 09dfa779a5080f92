SELECT station_name, count(*) AS studies, quantile_cont(minutes, 0.5) AS median_duration_min,
       quantile_cont(minutes, 0.9) AS p90_duration_min
FROM (
    SELECT station_name, study_instance_uid,
           date_diff('second', min(study_date + acquired_second), max(study_date + acquired_second)) / 60
               AS minutes
    FROM archive
    WHERE modality = 'CT' AND study_date >= DATE '2024-12-31' AND acquired_second IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
