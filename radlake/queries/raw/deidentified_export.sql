SELECT * EXCLUDE (study_date, date_grain), date_trunc(date_grain, study_date)::DATE AS study_period, date_grain
FROM (
    SELECT *, if(max(try_cast(regexp_extract(patient_age, '^ *(\d+) *[YMWD]? *$', 1) AS INT)) OVER () >= 89,
                 'year', 'month') AS date_grain
    FROM (
        SELECT study_instance_uid, series_instance_uid,
               arg_min(modality, (sop_instance_uid, modality)) AS modality,
               arg_min(body_part_examined, (sop_instance_uid, body_part_examined)) AS body_part_examined,
               arg_min(patient_age, (sop_instance_uid, patient_age)) AS patient_age,
               arg_min(patient_sex, (sop_instance_uid, patient_sex)) AS patient_sex,
               arg_min(study_date, (sop_instance_uid, study_date)) AS study_date
        FROM instances
        GROUP BY ALL
    )
)
