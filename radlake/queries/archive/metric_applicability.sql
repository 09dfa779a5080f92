SELECT metric, modality,
       CASE WHEN metric IN ('slice_thickness', 'ctdi_vol') THEN modality = 'CT'
            WHEN metric = 'kvp' THEN modality IN ('CT', 'XA', 'RF')
            ELSE modality = 'MR' END IS TRUE AS is_applicable,
       count(*) AS series_with_value
FROM archive
UNPIVOT (value FOR metric IN (slice_thickness, ctdi_vol, kvp, repetition_time, echo_time, flip_angle))
GROUP BY ALL
