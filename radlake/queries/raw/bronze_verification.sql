SELECT modality, count(*) AS instance_count, count(DISTINCT study_instance_uid) AS study_count,
       count(DISTINCT series_instance_uid) AS series_count,
       count(*) FILTER (list_has_any(image_type, ['LOCALIZER', 'SCOUT'])) AS localizer_count
FROM instances
GROUP BY ALL
