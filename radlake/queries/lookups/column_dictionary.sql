WITH clues AS (
    SELECT *,
           regexp_extract(upper(field_comment), '[0-9A-F]{4}(\s+|\s*,\s*)[0-9A-F]{4}') AS citation,
           nullif(left(citation, 4) || right(citation, 4), '') AS cited,
           (SELECT min(tag_id) FROM usable_attributes
            WHERE upper(replace(keyword, '_', '')) = upper(replace(field_name, '_', ''))) AS by_keyword
    FROM table_columns
), mapped AS (
    SELECT *, CASE
        WHEN field_comment LIKE 'computed:%' THEN ['computed', NULL]
        WHEN field_comment LIKE 'derived:%' THEN ['derived', cited]
        WHEN cited IS NOT NULL THEN ['direct', cited]
        WHEN field_name SIMILAR TO 'pixel_spacing_(row|col)' THEN ['derived', '00280030']
        WHEN field_name SIMILAR TO 'image_position_[xyz]' THEN ['derived', '00200032']
        WHEN field_name = 'instance_count' THEN ['computed', NULL]
        WHEN by_keyword IS NOT NULL THEN ['direct', by_keyword]
        ELSE ['unknown', NULL]
    END AS found
    FROM clues
)
SELECT full_table_name, field_name, found[1] AS origin, found[2] AS tag_id, keyword AS tag_keyword
FROM mapped LEFT JOIN dictionary ON dictionary.tag_id = found[2] AND found[1] = 'direct'
