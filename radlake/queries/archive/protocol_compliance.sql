SELECT DISTINCT study_instance_uid, series_instance_uid, parameter_name, target_value, allowed_deviation,
       station_name,
       CASE parameter_name WHEN 'slice_thickness' THEN slice_thickness WHEN 'kvp' THEN kvp
           WHEN 'repetition_time' THEN repetition_time WHEN 'echo_time' THEN echo_time END AS actual_value
FROM archive AS s
JOIN protocol_bands AS b
    ON s.modality = b.modality AND upper(trim(s.protocol_name, ' ')) = upper(trim(b.protocol_name, ' '))
WHERE scout_free AND isfinite(target_value) AND isfinite(allowed_deviation)
    AND abs(actual_value - target_value) > allowed_deviation + 1e-9
