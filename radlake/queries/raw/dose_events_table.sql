SELECT sop_instance_uid, event_idx::INT AS event_idx, study_instance_uid, ctdi_vol, dlp, kvp, phantom_type
FROM dose_events
