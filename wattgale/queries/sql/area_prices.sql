-- uses: load_prices, reporting_periods
WITH areas AS (SELECT region_id, country AS area FROM grid_regions UNION SELECT region_id, 'ALL' FROM grid_regions)
SELECT grid_id, period_start_utc, area, count(*) AS regions, avg(price_p_kwh) AS price
FROM load_prices JOIN reporting_periods USING (grid_id) JOIN areas USING (region_id)
WHERE period = 'L12M' AND date_key BETWEEN from_key AND to_key
GROUP BY ALL
