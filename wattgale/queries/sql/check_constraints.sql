-- uses: all_grids, fact_sources, latest_downloads, load_generation, load_weather, load_capacity
WITH regional AS (
    SELECT w.grid_id, region_id FROM regional_feed JOIN latest_downloads w USING (download_id)
    WHERE source = 'regional'),
prices AS (
    SELECT w.grid_id, tariff_letter, rates FROM price_feed JOIN latest_downloads w USING (download_id)
    WHERE source = 'prices'),
offences AS (
    SELECT grid_id, 'source_allowed' AS rule FROM latest_downloads ANTI JOIN fact_sources USING (source)
    UNION ALL SELECT grid_id, 'region_filled' FROM regional WHERE region_id IS NULL
    UNION ALL SELECT grid_id, 'region_allowed' FROM regional ANTI JOIN grid_regions USING (region_id)
              WHERE region_id IS NOT NULL
    UNION ALL SELECT grid_id, 'letter_allowed' FROM prices ANTI JOIN grid_regions USING (tariff_letter)
    UNION ALL SELECT grid_id, 'price_filled' FROM (SELECT grid_id, unnest(rates) AS rate FROM prices)
              WHERE rate.p IS NULL OR NOT isfinite(rate.p)
    UNION ALL SELECT grid_id, 'generation_key' FROM load_generation
              QUALIFY row_number() OVER (PARTITION BY grid_id, period_start_utc, fuel_id) > 1
    UNION ALL SELECT grid_id, 'weather_key' FROM load_weather
              QUALIFY row_number() OVER (PARTITION BY grid_id, hour_start_utc, point_id) > 1
    UNION ALL SELECT grid_id, 'capacity_key' FROM load_capacity
              QUALIFY row_number() OVER (PARTITION BY grid_id, technology, year, basis) > 1),
rules AS (
    SELECT unnest(['source_allowed', 'region_filled', 'region_allowed', 'letter_allowed', 'price_filled',
                   'generation_key', 'weather_key', 'capacity_key']) AS rule)
SELECT grid_id, rule, rule = 'capacity_key' AS stops_write, count(offences.rule) AS violations
FROM all_grids CROSS JOIN rules LEFT JOIN offences USING (grid_id, rule)
GROUP BY ALL
