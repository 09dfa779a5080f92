SELECT study_instance_uid, series_instance_uid, sop_instance_uid, field_value
FROM instances
LEFT JOIN (
    SELECT payload_id, arg_min(element.written, owner.path) AS field_value
    FROM firsts AS owner JOIN firsts AS element USING (payload_id)
    WHERE owner.path IN ('00190010', '00190011', '00190012') AND owner.written = 'GEMS_ACQU_01'
        AND element.path = '0019' || right(owner.path, 2) || '0A'
    GROUP BY ALL
) USING (payload_id)
WHERE manufacturer ILIKE '%ge%'
