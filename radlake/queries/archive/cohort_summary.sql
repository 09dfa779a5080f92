SELECT contrast_bolus_agent IS NOT NULL AS has_contrast,
       count(DISTINCT study_instance_uid) AS cohort_size_studies, count(*) AS cohort_size_series,
       count(DISTINCT manufacturer) AS distinct_manufacturers,
       date_trunc('month', min(study_date))::DATE AS earliest_study,
       date_trunc('month', max(study_date))::DATE AS latest_study,
       median(age_years) AS median_age_years
FROM thin_chest_cohort
GROUP BY ALL
