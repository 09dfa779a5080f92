SELECT rule_id, priority, r.series_type, rule_id IN (SELECT rule_id FROM valid_rules) AS is_valid,
       count(wins) AS matched_series, count(*) FILTER (wins) AS won_series
FROM series_type_rules AS r LEFT JOIN archive_matches USING (rule_id)
GROUP BY rule_id, priority, r.series_type
