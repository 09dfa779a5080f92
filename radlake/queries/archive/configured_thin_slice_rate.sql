SELECT manufacturer_group, modality, threshold_value, count(*) AS total,
       count(*) FILTER (slice_thickness <= threshold_value) AS qualifying,
       round(10000 * qualifying / total) / 100 AS pct_qualifying
FROM configured_volumes
GROUP BY manufacturer_group, modality, threshold_value
