SELECT tag_keyword, count(*) FILTER (modality = 'CT') AS ct_series
FROM (
    SELECT arg_min(modality, (sop_instance_uid, modality)) AS modality,
           unnest(list(DISTINCT coalesce(keyword, tag_id))) AS tag_keyword
    FROM instance_tags LEFT JOIN dictionary USING (tag_id)
    WHERE written IS NOT NULL
    GROUP BY study_uid, series_uid
)
GROUP BY ALL
HAVING ct_series > 0 AND count(*) FILTER (modality = 'MR') = 0
