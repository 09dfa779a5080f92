SELECT date_trunc('month', study_date)::DATE AS period_start, vendor, count(*) AS series_count
FROM archive
WHERE modality = 'MR' AND study_date >= DATE '2023-12-31'
GROUP BY ALL
