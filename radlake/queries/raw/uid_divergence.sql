SELECT unnest(['study', 'series', 'sop']) AS id_kind, count(*) AS total_rows,
       unnest([count(*) FILTER (study_written <> study_instance_uid),
               count(*) FILTER (series_written <> series_instance_uid),
               count(*) FILTER (sop_written <> sop_instance_uid)]) AS divergent_rows,
       count(*) - unnest([count(study_written), count(series_written), count(sop_written)]) AS missing_rows
FROM instances
