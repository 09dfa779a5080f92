SELECT date_trunc('month', make_timestamp(epoch_us(_ingestion_timestamp)))::DATE AS ingestion_month,
       count(*) AS source_rows, count(is_object) AS migrated_rows, count(*) - count(is_object) AS rejected_rows,
       coalesce(sum(tag_count), 0)::BIGINT AS tag_total, count(slice_thickness) AS rows_with_thickness
FROM instances
GROUP BY ALL
