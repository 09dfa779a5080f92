SELECT modality, column_name, count(*) AS total_series, count(value) AS with_value,
       total_series - with_value AS null_count, round(10000 * null_count / total_series) / 100 AS null_pct
FROM archive
UNPIVOT INCLUDE NULLS (value FOR column_name IN (slice_thickness, kvp, ctdi_vol, repetition_time))
GROUP BY modality, column_name
