SELECT modality, dose_metric, count(*) AS instance_count, count(as_double) AS with_value,
       quantile_cont(as_double, 0.5) AS p50, quantile_cont(as_double, 0.75) AS p75,
       quantile_cont(as_double, 0.95) AS p95
FROM instances
JOIN (
    VALUES (['MG'], '00400316', 'mean_glandular_dose'),
           (['XA', 'RF', 'DX', 'CR'], '0018115E', 'dose_area_product'),
           (['PT', 'NM'], '00181074', 'administered_activity')
) AS metrics (modalities, path, dose_metric) ON list_contains(modalities, modality)
LEFT JOIN firsts USING (payload_id, path)
WHERE is_current AND list_has_any(image_type, ['LOCALIZER', 'SCOUT']) IS NOT TRUE
GROUP BY ALL
