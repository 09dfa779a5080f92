SELECT modality, tag_id, count(*) AS reference_count, count(DISTINCT sop_instance_uid) AS instance_count
FROM instance_tags
WHERE (body ->> 'BulkDataURI') IS NOT NULL
GROUP BY ALL
