SELECT contrast_bolus_volume, count(*) AS series_count
FROM rolled_up
WHERE scope = 'raw' AND contrast_bolus_volume IS NOT NULL
GROUP BY ALL
ORDER BY series_count DESC, contrast_bolus_volume
LIMIT 10
