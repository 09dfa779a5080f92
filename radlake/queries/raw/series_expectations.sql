SELECT unnest(['modality_is_series_constant', 'manufacturer_is_series_constant',
               'slice_thickness_is_series_constant_or_null']) AS expectation,
       unnest([count(*) FILTER (modalities > 1), count(*) FILTER (makers > 1),
               count(*) FILTER (thicknesses > 1)]) AS failed_series,
       count(*) FILTER (greatest(modalities, makers, thicknesses) > 1) AS violating_series,
       count(*) AS total_series
FROM (
    SELECT count(DISTINCT modality) AS modalities, count(DISTINCT manufacturer) AS makers,
           count(DISTINCT slice_thickness) AS thicknesses
    FROM instances
    GROUP BY study_uid, series_uid
)
