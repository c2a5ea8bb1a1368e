-- uses: daily_price_wind
SELECT grid_id, day, price, wind, avg(price) OVER (PARTITION BY grid_id, year(day), month(day)) AS month_price,
       price / nullif(month_price, 0) - 1 AS relative
FROM daily_price_wind
