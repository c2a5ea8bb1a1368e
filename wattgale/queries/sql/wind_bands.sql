-- uses: region_half_hour
SELECT grid_id, region_id, band_order, ['Calm', 'Breezy', 'Windy'][band_order] AS band, count(*) AS half_hours,
       round(count(*) / sum(count(*)) OVER (PARTITION BY grid_id, region_id) + 1e-9, 4) AS share_of_time,
       round(avg(clean_pct) + sign(avg(clean_pct)) * 1e-9, 1) AS clean_pct,
       round(avg(gas_pct) + sign(avg(gas_pct)) * 1e-9, 1) AS gas_pct,
       round(avg(price) + sign(avg(price)) * 1e-9, 2) AS price
FROM (SELECT *, CASE WHEN wind_speed_100m < 4 THEN 1 WHEN wind_speed_100m < 10 THEN 2 ELSE 3 END AS band_order
      FROM region_half_hour WHERE wind_speed_100m IS NOT NULL)
GROUP BY grid_id, region_id, band_order
