SELECT study_instance_uid, series_instance_uid,
       coalesce(max(series_type) FILTER (wins), 'other') AS series_type,
       max(rule_id) FILTER (wins) AS rule_id,
       count(rule_id)::INT AS matched_rules
FROM archive_series LEFT JOIN archive_matches USING (study_instance_uid, series_instance_uid)
GROUP BY ALL
