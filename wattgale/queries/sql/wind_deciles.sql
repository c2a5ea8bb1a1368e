-- uses: decile_days
SELECT grid_id, decile, days, round_even(round(10 * COLUMNS('_ms$|_p$|_pct$'), 8), 0) / 10 + 0e0
FROM (SELECT grid_id, decile, count(*) AS days, avg(wind) AS wind_ms, avg(price) AS price_p,
             100 * avg(relative) AS vs_month_pct
      FROM decile_days GROUP BY ALL)
