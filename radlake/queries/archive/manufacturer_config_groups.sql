SELECT study_instance_uid, series_instance_uid, manufacturer, manufacturer_pattern AS matched_pattern,
       coalesce(manufacturer_group, manufacturer) AS manufacturer_normalized
FROM archive
LEFT JOIN manufacturer_config
    ON upper(manufacturer) LIKE upper(manufacturer_pattern) AND manufacturer_group IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY study_instance_uid, series_instance_uid
    ORDER BY length(manufacturer_pattern) DESC, manufacturer_pattern, manufacturer_group
)
