SELECT table_name, column_name, count(text) AS row_count,
       count(*) FILTER (regexp_matches(text, '^ *[{\[]')) AS json_like_rows,
       count(*) FILTER (json_type(body) = 'OBJECT') AS object_rows,
       count(*) FILTER (list_has_any(json_keys(body), ['00080018', '00080060', '0020000D', '0020000E']))
           AS payload_rows,
       count(*) FILTER (list_bool_or([k SIMILAR TO '[0-9a-fA-F]{8}' AND k <> upper(k) FOR k IN json_keys(body)]))
           AS lower_case_rows,
       payload_rows > row_count / 2 AS is_payload
FROM (
    SELECT *, if(json_valid(text), text, NULL) AS body
    FROM (
        SELECT 'raw_instances' AS table_name, column_name, text FROM raw_instances
        UNPIVOT (text FOR column_name IN (study_instance_uid, series_instance_uid, sop_instance_uid, dicom_payload))
        UNION ALL
        SELECT 'landing_lines', column_name, text FROM landing_lines
        UNPIVOT (text FOR column_name IN (source_file, line_text))
        UNION ALL
        SELECT table_name, column_name, NULL FROM information_schema.columns
        WHERE table_name IN ('raw_instances', 'landing_lines') AND data_type = 'VARCHAR'
    )
)
GROUP BY table_name, column_name
