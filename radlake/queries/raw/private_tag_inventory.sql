SELECT vendor, tag_id[1:4] AS tag_group, trim(written, ' ') AS creator,
       list_sort(list(DISTINCT tag_id[7:8])) AS slots,
       count(DISTINCT (study_instance_uid, series_instance_uid)) AS series_count
FROM (
    SELECT *, coalesce(
        (SELECT arg_min(vendor, place) FROM vendor_words WHERE contains(upper(manufacturer), word)), manufacturer
    ) AS vendor
    FROM instance_tags
    WHERE written IS NOT NULL AND tag_id SIMILAR TO '[0-9A-F]{3}[13579BDF]00[1-9A-F][0-9A-F]'
)
GROUP BY ALL
