SELECT vendor, modality, parameter_name, count(*) AS instance_count, count(number) AS with_value,
       quantile_cont(number, 0.5) AS p50, quantile_cont(number, 0.9) AS p90
FROM (
    SELECT coalesce(
               (SELECT arg_min(vendor, place) FROM vendor_words WHERE contains(upper(manufacturer), word)),
               manufacturer
           ) AS vendor,
           modality, unnest(['slice_thickness', 'ctdi_vol', 'repetition_time', 'echo_time']) AS parameter_name,
           unnest([shared_thickness, shared_ctdi, shared_repetition, shared_echo]) AS number
    FROM instances
    WHERE is_current AND len([e FOR e IN image_type IF e IS NULL OR e IN ('LOCALIZER', 'SCOUT')]) = 0
        AND sop_class_uid SIMILAR TO '\Q1.2.840.10008.5.1.4.1.1.\E(2\.1|2\.2|4\.1|4\.4|128\.1)'
)
GROUP BY ALL
