SELECT study_instance_uid, series_instance_uid, dose_region AS body_part_normalized,
       body_part_examined AS body_part_raw, ctdi_vol, manufacturer, station_name
FROM archive
WHERE scout_free AND modality = 'CT' AND dose_region = 'CHEST' AND ctdi_vol > 14
