SELECT CASE WHEN grouping(site) = 1 THEN 'fleet' WHEN grouping(station_name) = 1 THEN 'site' ELSE 'scanner' END
           AS report_level,
       site, station_name, count(DISTINCT study_instance_uid) AS study_count,
       count(DISTINCT (study_instance_uid, series_instance_uid)) AS series_count, count(*) AS instance_count
FROM (
    SELECT instances.*, coalesce(as_text, 'unknown') AS site
    FROM instances LEFT JOIN (FROM firsts WHERE path = '00080080') USING (payload_id)
    WHERE is_current AND year(study_date) IN (2024, 2025)
)
GROUP BY ROLLUP (site, station_name)
