-- uses: load_prices, load_weather
SELECT grid_id, day, price, wind, prices, winds
FROM (SELECT grid_id, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS day, avg(price_p_kwh) AS price, count(*) AS prices
      FROM load_prices GROUP BY ALL)
JOIN (SELECT grid_id, hour_start_utc::DATE AS day, avg(wind_speed_100m) AS wind, count(wind_speed_100m) AS winds
      FROM load_weather GROUP BY ALL) USING (grid_id, day)
WHERE winds > 0
