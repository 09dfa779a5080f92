SELECT study_instance_uid, series_instance_uid, station_name, ctdi_vol,
       2.5 * quantile_cont(ctdi_vol, 0.75) OVER peers
           - 1.5 * quantile_cont(ctdi_vol, 0.25) OVER peers AS upper_fence,
       count(*) OVER peers AS group_size
FROM archive
WHERE scout_free AND modality = 'CT' AND ctdi_vol IS NOT NULL
WINDOW peers AS (PARTITION BY station_name, trim(part, ' '))
QUALIFY ctdi_vol > upper_fence + 1e-9
