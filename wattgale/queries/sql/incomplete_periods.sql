-- uses: load_regional_intensity, load_weather, load_prices, load_national_mix
SELECT grid_id, 'region_coverage' AS check_name, period_start_utc, count(*)::DOUBLE AS found, 18 AS expected
FROM load_regional_intensity GROUP BY grid_id, period_start_utc HAVING count(*) <> 18
UNION ALL
SELECT grid_id, 'weather_coverage', hour_start_utc, count(*), 15
FROM load_weather GROUP BY grid_id, hour_start_utc HAVING count(*) <> 15
UNION ALL
SELECT grid_id, 'price_coverage', period_start_utc, count(*), 14
FROM load_prices GROUP BY grid_id, period_start_utc HAVING count(*) <> 14
UNION ALL
SELECT grid_id, 'mix_total', period_start_utc, sum(share_pct), 100
FROM load_national_mix GROUP BY grid_id, period_start_utc HAVING sum(share_pct) NOT BETWEEN 98 AND 102
