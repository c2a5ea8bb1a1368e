-- uses: region_half_hour
SELECT grid_id, region_id, coalesce(season, 'All year') AS season, half_hour // 2 AS hour_uk,
       round(avg(clean_pct) + sign(avg(clean_pct)) * 1e-9, 1) AS clean_pct,
       round(avg(gas_pct) + sign(avg(gas_pct)) * 1e-9, 1) AS gas_pct,
       round(avg(price) + sign(avg(price)) * 1e-9, 2) AS price
FROM region_half_hour
GROUP BY grid_id, region_id, half_hour // 2, ROLLUP (region_half_hour.season)
