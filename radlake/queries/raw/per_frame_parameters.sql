SELECT sop_instance_uid, frame::INT AS frame_idx, study_instance_uid, series_instance_uid,
       coalesce(own_thickness, shared_thickness) AS slice_thickness, coalesce(own_ctdi, shared_ctdi) AS ctdi_vol,
       coalesce(own_current, shared_current) AS tube_current_ma, coalesce(own_echo, shared_echo) AS echo_time
FROM instances
JOIN (SELECT payload_id, place - 1 AS frame FROM elements WHERE path = '52009230') USING (payload_id)
LEFT JOIN (
    SELECT payload_id, items[1] AS frame,
           max(as_double) FILTER (path = '52009230/00289110/00180050') AS own_thickness,
           max(as_double) FILTER (path = '52009230/00189321/00189345') AS own_ctdi,
           max(as_double) FILTER (path = '52009230/00189321/00189330') AS own_current,
           max(as_double) FILTER (path = '52009230/00189114/00189082') AS own_echo
    FROM elements
    WHERE items[2] = 0 AND place = 1
    GROUP BY ALL
) USING (payload_id, frame)
WHERE is_current AND sop_class_uid SIMILAR TO '\Q1.2.840.10008.5.1.4.1.1.\E(2\.1|2\.2|4\.1|4\.4|128\.1)'
