SELECT *
FROM (SELECT station_name, study_date, body_part_examined, count(*) AS cell_size FROM archive GROUP BY ALL)
WHERE cell_size < 5
