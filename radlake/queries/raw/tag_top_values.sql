SELECT tag_id, (row_number() OVER (PARTITION BY tag_id ORDER BY count(*) DESC, raw_value))::INT AS value_rank,
       raw_value, count(*) AS series_count, count(*) OVER (PARTITION BY tag_id) AS distinct_values
FROM (
    SELECT tag_id, arg_min(written, (sop_instance_uid, written)) AS raw_value
    FROM instance_tags
    WHERE written IS NOT NULL AND vr IN ('CS', 'DS', 'IS', 'US', 'FD', 'FL')
    GROUP BY study_uid, series_uid, tag_id
)
GROUP BY tag_id, raw_value
QUALIFY value_rank <= 20
