SELECT vendor, count(*) AS total,
       count(*) FILTER (slice_thickness <= greatest(
           if(manufacturer ILIKE '%ge%', 0.625, NULL), if(manufacturer ILIKE '%siemens%', 0.5, NULL),
           if(manufacturer ILIKE '%philips%', 0.8, NULL), if(manufacturer ILIKE '%canon%', 0.5, NULL)
       )) AS qualifying,
       round(10000 * qualifying / total) / 100 AS pct_qualifying
FROM archive
WHERE scout_free AND modality = 'CT'
GROUP BY vendor
