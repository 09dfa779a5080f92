SELECT coalesce(institution_name, 'unknown') AS site, date_trunc('month', study_date)::DATE AS period_start,
       modality, if(count(*) >= 11, count(*), NULL) AS series_count, count(*) < 11 AS is_suppressed
FROM archive
GROUP BY ALL
