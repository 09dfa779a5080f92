SELECT modality, exclusion, count(*) FILTER (kept) AS kept_series,
       avg(slice_thickness) FILTER (kept) AS avg_thickness
FROM (
    SELECT modality, slice_thickness,
           unnest(['none', 'scout_labels', 'scout_and_derived', 'volumetric']) AS exclusion,
           unnest([true, scout_free,
                   scout_free AND NOT list_has_any(image_type, ['DERIVED', 'SECONDARY', 'PHANTOM']),
                   series_type = 'volumetric']) AS kept
    FROM classified_archive
)
GROUP BY ALL
