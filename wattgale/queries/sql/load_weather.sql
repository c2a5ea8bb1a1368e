-- uses: latest_downloads
SELECT grid_id,
       try_strptime(regexp_extract(stamp, '^\d{4}-\d\d-\d\dT\d\d:\d\d'), '%Y-%m-%dT%H:%M') AS hour_start_utc, point_id,
       try_cast(wind::VARCHAR AS DECIMAL(4, 1)) AS wind_speed_100m,
       try_cast(try_cast(radiation::VARCHAR AS DECIMAL(18, 0)) AS INT) AS solar_radiation,
       try_cast(temperature::VARCHAR AS DECIMAL(4, 1)) AS temperature_c
FROM (SELECT w.*, point_id, unnest(hourly.time) AS stamp, unnest(hourly.wind_speed_100m) AS wind,
             unnest(hourly.shortwave_radiation) AS radiation, unnest(hourly.temperature_2m) AS temperature
      FROM weather_feed JOIN latest_downloads w USING (download_id)
      WHERE source = 'weather' AND len(hourly.time) = len(hourly.wind_speed_100m)
        AND len(hourly.time) = len(hourly.shortwave_radiation) AND len(hourly.time) = len(hourly.temperature_2m))
WHERE hour_start_utc >= window_start AND hour_start_utc < window_end
  AND (isfinite(wind) OR isfinite(radiation) OR isfinite(temperature))
