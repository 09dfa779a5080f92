SELECT modality, raw_value, count(*) AS occurrences
FROM (
    SELECT arg_min(modality, (sop_instance_uid, modality)) AS modality,
           arg_min(written, (sop_instance_uid, written))
               FILTER (tag_id = (SELECT min(tag_id) FROM dictionary WHERE keyword = 'SliceThickness')) AS raw_value
    FROM instance_tags
    GROUP BY study_uid, series_uid
)
WHERE raw_value IS NOT NULL
GROUP BY ALL
