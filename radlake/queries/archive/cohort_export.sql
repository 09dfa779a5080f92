SELECT study_instance_uid, series_instance_uid, modality, manufacturer, body_part_examined,
       date_trunc('month', study_date)::DATE AS study_date, patient_age, slice_thickness, contrast_bolus_agent
FROM thin_chest_cohort
WHERE contrast_bolus_agent IS NOT NULL
