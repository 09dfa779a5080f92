SELECT *, count(*) OVER (
           PARTITION BY patient_age, patient_sex, body_part_examined, study_period, body_part_dropped
       ) AS cell_size
FROM (
    SELECT * REPLACE (CASE WHEN NOT body_part_dropped THEN body_part_examined END AS body_part_examined)
    FROM (
        SELECT *, count(*) OVER (PARTITION BY patient_age, patient_sex, body_part_examined, study_period) < 5
                   AS body_part_dropped
        FROM (
            SELECT study_instance_uid, series_instance_uid, modality, patient_age, patient_sex, body_part_examined,
                   date_trunc(if(max(age_number) OVER () >= 89, 'year', 'month'), study_date)::DATE AS study_period
            FROM archive
            WHERE scout_free AND modality IN ('CT', 'MR')
        )
    )
)
QUALIFY cell_size >= 5
