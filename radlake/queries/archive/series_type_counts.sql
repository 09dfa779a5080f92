SELECT series_type, count(*) AS series_count FROM classified_archive GROUP BY ALL
