SELECT manufacturer, vendor, count(*) AS series_count,
       (sum(count(*)) OVER (PARTITION BY vendor))::BIGINT AS vendor_series
FROM archive
GROUP BY manufacturer, vendor
