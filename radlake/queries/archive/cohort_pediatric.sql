SELECT study_instance_uid, series_instance_uid, modality, patient_age, age_days,
       date_trunc(if(max(age_number) OVER () >= 89, 'year', 'month'), study_date)::DATE AS study_period
FROM archive
WHERE scout_free AND modality IN ('CT', 'MR') AND age_days <= 729
