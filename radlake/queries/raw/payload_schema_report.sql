SELECT tag_key, vr,
       CASE WHEN json_type(body, '$.Value[0]') IS NULL THEN if((body ->> 'BulkDataURI') IS NULL, 'empty', 'bulk')
            WHEN json_type(body, '$.Value[0]') = 'VARCHAR' THEN 'string'
            WHEN json_type(body, '$.Value[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(body, '$.Value[0]')) END AS value_kind,
       count(*) AS row_count, coalesce(max(json_array_length(body, '$.Value')), 0)::INT AS max_elements
FROM instance_tags
GROUP BY ALL
