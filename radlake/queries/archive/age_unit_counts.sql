SELECT CASE WHEN age_number IS NULL THEN 'unknown' ELSE coalesce(archive.age_unit, 'none') END AS age_unit,
       age_years IS NOT NULL AS reads_as_years, count(*) AS series_count
FROM archive
GROUP BY ALL
