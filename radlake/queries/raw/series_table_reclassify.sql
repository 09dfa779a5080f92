SELECT study_instance_uid, series_instance_uid, modality, protocol_name, slice_thickness, image_type,
       instance_count, s.series_type AS previous_type, coalesce(m.series_type, 'other') AS series_type,
       s.series_type <> coalesce(m.series_type, 'other') AS is_changed
FROM built_series AS s
LEFT JOIN (FROM matches_by_edition WHERE is_revised AND wins AND scope = 'raw') AS m
    ON m.study_uid IS NOT DISTINCT FROM study_instance_uid AND m.series_uid IS NOT DISTINCT FROM series_instance_uid
WHERE s.scope = 'raw'
