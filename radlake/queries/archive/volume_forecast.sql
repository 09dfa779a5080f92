WITH counts AS (
    SELECT modality, date_diff('month', DATE '2022-01-01', study_date) AS month,
           count(DISTINCT study_instance_uid) AS studies
    FROM archive
    WHERE modality IS NOT NULL AND year(study_date) BETWEEN 2022 AND 2025
    GROUP BY ALL
), lines AS (
    SELECT modality, regr_slope(coalesce(studies, 0), month) AS slope,
           regr_intercept(coalesce(studies, 0), month) AS intercept
    FROM (SELECT modality, unnest(range(48)) AS month FROM (SELECT DISTINCT modality FROM counts))
    LEFT JOIN counts USING (modality, month)
    GROUP BY ALL
)
SELECT modality, make_date(2026, month - 47, 1) AS period_start,
       greatest(intercept + slope * month, 0) AS forecast_studies
FROM (SELECT *, unnest(range(48, 54)) AS month FROM lines)
