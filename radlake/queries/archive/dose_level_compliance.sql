SELECT station_name, region, drl_mgy, count(*) AS series_count,
       count(*) FILTER (ctdi_vol > drl_mgy) AS over_level,
       round(10000 * over_level / series_count) / 100 AS pct_over
FROM archive JOIN (SELECT DISTINCT region, drl_mgy FROM dose_regions) ON region = dose_region
WHERE scout_free AND modality = 'CT' AND ctdi_vol IS NOT NULL AND age_years >= 18 AND drl_mgy IS NOT NULL
GROUP BY station_name, region, drl_mgy
