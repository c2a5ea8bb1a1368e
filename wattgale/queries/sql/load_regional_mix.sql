-- uses: current_regional_records, fuel_numbers
SELECT grid_id, period_start_utc, region_id, fuel_id, date_key, half_hour,
       max(try_cast(item.perc::VARCHAR AS DECIMAL(4, 1))) AS share_pct
FROM (SELECT *, unnest(generationmix) AS item FROM current_regional_records) JOIN fuel_numbers ON fuel = item.fuel
GROUP BY ALL
HAVING share_pct IS NOT NULL
