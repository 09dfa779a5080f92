SELECT study_instance_uid, coalesce(series, 0) AS header_series, header_max_ctdi,
       coalesce(events, 0) AS event_count, event_max_ctdi, total_dlp
FROM (
    SELECT study_instance_uid, count(DISTINCT series_instance_uid) AS series, max(ctdi_vol) AS header_max_ctdi
    FROM instances
    WHERE is_current AND modality = 'CT' AND ctdi_vol IS NOT NULL
    GROUP BY ALL
)
FULL JOIN (
    SELECT study_instance_uid, count(*) AS events, max(ctdi_vol) AS event_max_ctdi, sum(dlp) AS total_dlp
    FROM dose_events
    GROUP BY ALL
) USING (study_instance_uid)
