SELECT station_name, body_region AS region, count(*) AS series_count,
       quantile_cont(slice_thickness, 0.25) AS p25, quantile_cont(slice_thickness, 0.5) AS p50,
       quantile_cont(slice_thickness, 0.75) AS p75
FROM archive
WHERE scout_free AND modality = 'CT' AND slice_thickness IS NOT NULL
GROUP BY ALL
