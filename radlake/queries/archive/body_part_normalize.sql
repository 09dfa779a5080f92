SELECT body_part_examined, body_region AS region,
       CASE WHEN body_region NOT IN ('NECK', 'SPINE') THEN body_region
            WHEN part LIKE '%CERVICAL%' THEN 'CERVICAL_SPINE'
            WHEN part LIKE '%THORACIC%' THEN 'THORACIC_SPINE'
            WHEN part LIKE '%LUMBAR%' THEN 'LUMBAR_SPINE'
            ELSE body_region END AS region_detail,
       count(*) AS series_count
FROM archive
GROUP BY ALL
