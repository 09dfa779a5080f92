SELECT *, count(*) OVER (PARTITION BY station_name) AS station_site_count
FROM (
    SELECT station_name, coalesce(institution_name, 'unknown') AS institution, count(*) AS series_count,
           list_sort(list_distinct(list(utc_offset))) AS utc_offsets
    FROM archive
    WHERE modality = 'CT'
    GROUP BY ALL
)
