SELECT station_name, count(*) AS instance_count, sum(frames)::BIGINT AS frame_count,
       count(*) FILTER (depth > 0) AS modulated_instances, sum(total) / sum(frames) AS mean_ma,
       quantile_cont(depth, 0.5) AS p50_depth, quantile_cont(depth, 0.9) AS p90_depth
FROM (
    SELECT station_name, sop_instance_uid, count(*) AS frames, sum(ma) AS total, (max(ma) - min(ma)) / avg(ma) AS depth
    FROM (
        SELECT station_name, sop_instance_uid, coalesce(own_current, shared_current) AS ma
        FROM instances
        JOIN (SELECT payload_id, place - 1 AS frame FROM elements WHERE path = '52009230') USING (payload_id)
        LEFT JOIN (
            SELECT payload_id, items[1] AS frame, as_double AS own_current
            FROM elements
            WHERE path = '52009230/00189321/00189330' AND items[2] = 0 AND place = 1
        ) USING (payload_id, frame)
        WHERE is_current AND len([e FOR e IN image_type IF e IS NULL OR e IN ('LOCALIZER', 'SCOUT')]) = 0
            AND sop_class_uid SIMILAR TO '\Q1.2.840.10008.5.1.4.1.1.2.\E[12]'
    )
    WHERE ma > 0
    GROUP BY ALL
)
WHERE frames >= 2
GROUP BY ALL
