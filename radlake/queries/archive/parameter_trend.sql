SELECT date_trunc('quarter', study_date)::DATE AS period_start, count(*) AS series_count,
       quantile_cont(slice_thickness, 0.5) AS p50_thickness, quantile_cont(slice_thickness, 0.9) AS p90_thickness,
       quantile_cont(ctdi_vol, 0.5) AS p50_ctdi, quantile_cont(ctdi_vol, 0.9) AS p90_ctdi
FROM archive
WHERE scout_free AND modality = 'CT' AND year(study_date) >= 2018
GROUP BY ALL
