SELECT manufacturer, thickness[2] AS slice_thickness, count(*) AS series_count
FROM (
    SELECT arg_min(written, (sop_instance_uid, written)) FILTER (path = '00080060') AS modality,
           arg_min(written, (sop_instance_uid, written)) FILTER (path = '00080070') AS manufacturer,
           arg_min((written, as_double), (sop_instance_uid, written)) FILTER (path = '00180050') AS thickness
    FROM instances JOIN firsts USING (payload_id)
    WHERE written IS NOT NULL
    GROUP BY study_uid, series_uid
)
WHERE modality = 'CT' AND manufacturer IS NOT NULL AND thickness[1] IS NOT NULL
GROUP BY ALL
ORDER BY series_count DESC, manufacturer, slice_thickness NULLS LAST
LIMIT 15
