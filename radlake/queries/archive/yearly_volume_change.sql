SELECT *, lag(study_year) OVER years AS previous_year,
       study_count - lag(study_count) OVER years AS study_change
FROM (
    SELECT station_name, year(study_date)::INT AS study_year, count(DISTINCT study_instance_uid) AS study_count
    FROM archive
    WHERE modality = 'CT' AND study_year >= 2018
    GROUP BY ALL
)
WINDOW years AS (PARTITION BY station_name ORDER BY study_year)
