SELECT tag_id, coalesce(keyword, tag_id) AS tag_keyword, count(*) AS series_with_value,
       100 * count(*) / (SELECT count(*) FROM (SELECT DISTINCT study_uid, series_uid FROM instances))
           AS coverage_pct
FROM (SELECT DISTINCT study_uid, series_uid, tag_id FROM instance_tags WHERE written IS NOT NULL)
LEFT JOIN dictionary USING (tag_id)
GROUP BY tag_id, keyword
