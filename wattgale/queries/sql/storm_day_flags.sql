-- uses: daily_price_wind, damaging_gusts
SELECT grid_id, day, count(DISTINCT region_id) AS damaged_regions, damaged_regions >= 3 AS is_storm
FROM daily_price_wind LEFT JOIN damaging_gusts USING (day)
GROUP BY grid_id, day
