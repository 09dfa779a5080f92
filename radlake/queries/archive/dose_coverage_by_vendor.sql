SELECT vendor, count(*) AS total_series, count(ctdi_vol) AS with_value,
       round(10000 * with_value / total_series) / 100 AS pct_populated,
       count(*) FILTER (scout_free) AS scout_free_series,
       round(10000 * count(ctdi_vol) FILTER (scout_free) / nullif(scout_free_series, 0)) / 100 AS scout_free_pct
FROM archive
WHERE modality = 'CT'
GROUP BY vendor
