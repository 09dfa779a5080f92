SELECT study_instance_uid, series_instance_uid, modality, manufacturer, parameter_name, parameter_value
FROM archive UNPIVOT (parameter_value FOR parameter_name IN (slice_thickness, repetition_time, kvp))
WHERE scout_free AND CASE modality || ' ' || parameter_name
    WHEN 'CT slice_thickness' THEN parameter_value < 0.75
    WHEN 'MR repetition_time' THEN parameter_value > 4000
    WHEN 'DX kvp' THEN parameter_value BETWEEN 80 AND 120
END
