SELECT date_trunc('month', study_date)::DATE AS period_start, modality,
       count(DISTINCT study_instance_uid) AS study_count, count(*) AS series_count
FROM archive
WHERE modality IN ('CT', 'MR', 'PT') AND year(study_date) >= 2018
GROUP BY ALL
