SELECT patient_age, age_number, age_unit, age_years, age_days, count(*) AS series_count
FROM archive
GROUP BY ALL
