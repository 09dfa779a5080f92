SELECT station_name, dose_region AS region, level_id, age_band, drl_mgy, count(*) AS series_count,
       quantile_cont(ctdi_vol, 0.5) AS median_ctdi, sum((ctdi_vol > drl_mgy)::INT)::BIGINT AS over_level,
       100 * over_level / series_count AS pct_over
FROM (
    SELECT station_name, dose_region, ctdi_vol, level_id, age_band, drl_mgy
    FROM (FROM archive WHERE scout_free AND modality = 'CT' AND ctdi_vol IS NOT NULL AND age_days < 6570)
    LEFT JOIN (FROM dose_reference_levels WHERE isfinite(drl_mgy))
        ON region = dose_region
        AND age_days >= coalesce(min_age_days, 0) AND age_days < coalesce(max_age_days, 6570)
    QUALIFY 1 = row_number() OVER (PARTITION BY study_instance_uid, series_instance_uid ORDER BY drl_mgy, level_id)
)
GROUP BY station_name, dose_region, level_id, age_band, drl_mgy
