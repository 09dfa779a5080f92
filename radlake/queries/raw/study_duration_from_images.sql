SELECT station_name, count(*) FILTER (minutes <= 720) AS studies,
       count(*) FILTER (minutes > 720) AS overlong_studies,
       quantile_cont(minutes, 0.5) FILTER (minutes <= 720) AS median_duration_min,
       quantile_cont(minutes, 0.9) FILTER (minutes <= 720) AS p90_duration_min
FROM (
    SELECT station_name, study_instance_uid, date_diff('second', min(moment), max(moment)) / 60 AS minutes
    FROM instances
    JOIN (
        SELECT payload_id, date_trunc('second', coalesce(
                   max(as_date) FILTER (path = '00080022') + max(as_time) FILTER (path = '00080032'),
                   max(as_datetime) FILTER (path = '0008002A')
               )) AS moment
        FROM firsts
        GROUP BY ALL
    ) USING (payload_id)
    WHERE is_current AND modality = 'CT' AND moment IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
