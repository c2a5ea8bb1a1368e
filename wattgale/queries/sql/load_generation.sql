-- uses: latest_downloads
WITH records AS (
    SELECT w.grid_id,
           try_strptime(replace(regexp_extract(trim(period_from), '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d$'), 'T', ' '),
                        '%Y-%m-%d %H:%M:%S') AS period_start_utc,
           timezone('Europe/London', timezone('UTC', period_start_utc)) AS wall_clock,
           (try_cast(trim(wind) AS DECIMAL(8, 1)) + coalesce(try_cast(trim(wind_emb) AS DECIMAL(8, 1)), 0))::VARCHAR
               AS all_wind,
           [all_wind, solar, hydro, biomass, nuclear, imports, other, gas, coal, storage] AS texts
    FROM megawatt_feed JOIN latest_downloads w USING (download_id)
    WHERE source = 'megawatts' AND period_start_utc >= window_start AND period_start_utc < window_end)
SELECT grid_id, period_start_utc, fuel::INT AS fuel_id, strftime(wall_clock, '%Y%m%d')::INT AS date_key,
       (hour(wall_clock) * 2 + minute(wall_clock) // 30)::INT AS half_hour,
       try_cast(trim(texts[fuel]) AS DECIMAL(8, 1)) AS mw
FROM records, range(1, 11) AS fuels(fuel)
WHERE mw IS NOT NULL
