WITH RECURSIVE ladder AS (
    SELECT station_name, body_part_examined, study_date, 0 AS step, '' AS grain, false AS released
    FROM archive
    WHERE study_date IS NOT NULL
    UNION ALL
    SELECT station_name, body_part_examined, study_date, step + 1,
           ['day', 'week', 'month', 'quarter'][step + 1] AS next_grain,
           5 <= count(*) OVER (
               PARTITION BY station_name, body_part_examined, date_trunc(next_grain, study_date)
           )
    FROM ladder
    WHERE NOT released AND step < 4
)
SELECT station_name, body_part_examined, grain AS date_grain,
       date_trunc(grain, study_date)::DATE AS period_start, count(*) AS cell_size
FROM ladder
WHERE released
GROUP BY ALL
UNION ALL
SELECT NULL, NULL, 'suppressed', NULL, count(*) FROM ladder WHERE step = 4 AND NOT released HAVING count(*) > 0
