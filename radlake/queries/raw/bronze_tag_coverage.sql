SELECT modality, count(*) AS instance_count, count(path) AS rows_with_tag,
       count(contrast_bolus_agent) AS rows_with_value,
       count(DISTINCT (study_instance_uid, series_instance_uid)) FILTER (contrast_bolus_agent IS NOT NULL)
           AS series_with_value,
       round(10000 * rows_with_tag / instance_count) / 100 AS coverage_pct
FROM instances LEFT JOIN (FROM nodes WHERE path = '00180010') USING (payload_id)
GROUP BY modality
