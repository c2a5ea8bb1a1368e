-- uses: load_regional_mix, reporting_periods, load_prices, area_prices, load_weather
WITH mix AS (
    SELECT grid_id, period_start_utc, region_id, date_key // 100 % 100 AS month, half_hour,
           sum(if(fuel_id <= 5, share_pct, 0)) AS clean, sum(if(fuel_id = 8, share_pct, 0)) AS gas,
           100 - sum(if(fuel_id = 6, share_pct, 0)) AS home_grown
    FROM load_regional_mix JOIN reporting_periods USING (grid_id)
    WHERE period = 'L12M' AND date_key BETWEEN from_key AND to_key GROUP BY ALL),
wind AS (SELECT grid_id, hour_start_utc, avg(wind_speed_100m) AS wind_speed_100m FROM load_weather GROUP BY ALL)
SELECT m.grid_id, m.period_start_utc, m.region_id,
       CASE WHEN month IN (3, 4, 5) THEN 'Spring' WHEN month IN (6, 7, 8) THEN 'Summer'
            WHEN month IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS season,
       m.half_hour, 100 * clean / home_grown AS clean_pct, 100 * gas / home_grown AS gas_pct,
       CASE WHEN is_aggregate THEN a.price ELSE p.price_p_kwh::DOUBLE END AS price, wind_speed_100m
FROM mix m
JOIN grid_regions r ON r.region_id = m.region_id
LEFT JOIN load_prices p ON p.grid_id = m.grid_id AND p.period_start_utc = m.period_start_utc
    AND p.region_id = m.region_id
LEFT JOIN area_prices a ON a.grid_id = m.grid_id AND a.period_start_utc = m.period_start_utc AND a.area = r.country
LEFT JOIN wind w ON w.grid_id = m.grid_id AND w.hour_start_utc = date_trunc('hour', m.period_start_utc)
WHERE home_grown > 0
