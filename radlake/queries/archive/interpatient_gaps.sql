SELECT station_name, count(*) AS gap_count, count(*) FILTER (started < previous) AS overlap_count,
       median(date_diff('second', previous, started) / 60) AS median_interpatient_min
FROM (
    SELECT *, lag(finished) OVER (PARTITION BY station_name ORDER BY started, study_instance_uid) AS previous
    FROM ct_visits
)
WHERE previous::DATE = started::DATE
GROUP BY ALL
