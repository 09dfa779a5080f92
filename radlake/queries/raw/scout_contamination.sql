SELECT manufacturer, modality, image_type[3] AS image_type_class, count(*) AS instance_count,
       avg(slice_thickness) AS avg_mm, min(slice_thickness) AS min_mm, max(slice_thickness) AS max_mm
FROM instances
GROUP BY ALL
