SELECT manufacturer, count(*) AS series_count, avg(slice_thickness) AS avg_mm,
       quantile_cont(slice_thickness, 0.5) AS p50_mm, quantile_cont(slice_thickness, 0.95) AS p95_mm
FROM classified_archive
WHERE modality = 'CT' AND series_type = 'volumetric'
GROUP BY ALL
