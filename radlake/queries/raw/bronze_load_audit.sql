SELECT source_file, count(*) AS line_count,
       count(*) FILTER (trim(line_text, ' ') = '') AS blank_lines,
       count(*) FILTER (trim(line_text, ' ') <> '' AND is_object IS NULL) AS malformed_lines,
       count(*) FILTER (is_object AND NOT is_loaded) AS missing_id_lines,
       count(*) FILTER (is_loaded) AS loaded_lines,
       count(DISTINCT sop_written) FILTER (is_loaded) AS distinct_instances
FROM landed
GROUP BY ALL
