-- uses: target_pace
SELECT grid_id, year::INT AS year, start_x, clean_l12m + along * (95 - clean_l12m) AS needed_pct,
       clean_l12m + along * (projected_pct - clean_l12m) AS on_pace_pct
FROM (SELECT *, year(last_period_utc) + (month(last_period_utc) - 1) / 12 - 0.5 + day(last_period_utc) / 365 AS start_x,
             (year + 0.5 - start_x) / (2030.5 - start_x) AS along
      FROM target_pace, range(1900, 2031) AS years(year))
WHERE year >= start_x
