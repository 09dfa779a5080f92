SELECT DISTINCT study_instance_uid, series_instance_uid, region, drl_mgy
FROM instances
JOIN dose_regions ON list_bool_and([upper(body_part_examined) LIKE p FOR p IN patterns])
WHERE modality = 'CT' AND len([e FOR e IN image_type IF e IS NULL OR e IN ('LOCALIZER', 'SCOUT')]) = 0
QUALIFY place = min(place) OVER (PARTITION BY body_part_examined) AND ctdi_vol > drl_mgy
