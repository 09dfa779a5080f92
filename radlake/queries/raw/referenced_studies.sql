SELECT study_instance_uid, series_instance_uid,
       body ->> '/Value/0/00081150/Value/0' AS referenced_sop_class_uid,
       body ->> '/Value/0/00081155/Value/0' AS referenced_sop_instance_uid,
       count(*) AS instance_rows
FROM instance_tags
WHERE tag_key = '00081110'
GROUP BY ALL
