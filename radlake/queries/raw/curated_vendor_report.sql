SELECT manufacturer, count(*) FILTER (is_raw) AS raw_rows, avg(slice_thickness) FILTER (is_raw) AS raw_avg_mm,
       count(*) FILTER (NOT is_raw) AS series_count, avg(slice_thickness) FILTER (NOT is_raw) AS avg_mm,
       quantile_cont(slice_thickness, 0.5) FILTER (NOT is_raw) AS p50_mm,
       count(manufacturer) FILTER (
           NOT is_raw AND slice_thickness <= if(upper(manufacturer) LIKE '%PHILIPS%', 2.0, 1.25)
       ) AS thin_series
FROM (
    SELECT true AS is_raw, manufacturer, modality, slice_thickness FROM instances
    UNION ALL
    SELECT false, manufacturer, modality, slice_thickness
    FROM built_series
    WHERE scope = 'raw' AND series_type = 'volumetric'
)
WHERE modality = 'CT'
GROUP BY manufacturer
