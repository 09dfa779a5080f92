SELECT ingestion_day, modality, count(*) AS instance_count, count(*) - count(study_date) AS undated_count,
       max(ingestion_day - study_date)::INT AS max_delay_days, avg(ingestion_day - study_date) AS mean_delay_days
FROM (SELECT *, make_timestamp(epoch_us(_ingestion_timestamp))::DATE AS ingestion_day FROM instances)
GROUP BY ALL
