SELECT study_uid AS study_instance_uid, series_uid AS series_instance_uid,
       count(DISTINCT COLUMNS('^(modality|manufacturer|slice_thickness)$')) AS '\1_distinct_count'
FROM instances
GROUP BY study_uid, series_uid
HAVING greatest(modality_distinct_count, manufacturer_distinct_count, slice_thickness_distinct_count) > 1
