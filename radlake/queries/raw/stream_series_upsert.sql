SELECT study_instance_uid, series_instance_uid, modality, manufacturer, protocol_name, study_date,
       slice_thickness, image_type, instance_count, _last_ingestion_timestamp, series_type
FROM built_series
WHERE scope = 'raw'
