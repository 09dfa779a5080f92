SELECT vendor, count(*) AS series_count, quantile_cont(slice_thickness, 0.5) AS p50,
       quantile_cont(slice_thickness, 0.9) AS p90, quantile_cont(slice_thickness, 0.99) AS p99
FROM archive
WHERE scout_free AND modality = 'CT' AND slice_thickness IS NOT NULL
GROUP BY ALL
