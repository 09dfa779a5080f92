SELECT study_uid, series_uid, tag_id, coalesce(keyword, tag_id) AS tag_keyword,
       coalesce(attribute_name, '(unknown — possibly private/vendor tag)') AS tag_name, vr,
       if(tag_id IN ('00100010', '00080090', '00081070', '00100020', '00080050'), NULL, written) AS value
FROM instance_tags LEFT JOIN dictionary USING (tag_id)
WHERE written IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY study_uid, series_uid, tag_id ORDER BY sop_instance_uid, written, vr NULLS FIRST
)
