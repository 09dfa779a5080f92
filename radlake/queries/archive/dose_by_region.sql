SELECT dose_region AS region, count(*) AS series_count, quantile_cont(ctdi_vol, 0.5) AS p50,
       quantile_cont(ctdi_vol, 0.75) AS p75, quantile_cont(ctdi_vol, 0.95) AS p95
FROM archive
WHERE scout_free AND modality = 'CT' AND ctdi_vol IS NOT NULL
GROUP BY ALL
