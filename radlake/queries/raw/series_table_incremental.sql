SELECT study_instance_uid, series_instance_uid, modality, protocol_name, slice_thickness, image_type,
       instance_count, _last_ingestion_timestamp, series_type,
       CASE WHEN NOT bool_or(scope = 'landed') OVER same_series THEN 'unchanged'
            WHEN NOT bool_or(scope = 'raw') OVER same_series THEN 'inserted'
            ELSE 'updated' END AS refresh_action
FROM built_series
WINDOW same_series AS (PARTITION BY study_uid, series_uid)
QUALIFY scope = 'both'
