-- uses: decile_days, storm_day_flags
SELECT grid_id, first_day, last_day, days, storm_days, round_even(round(10 * COLUMNS('_p$|_pct$'), 8), 0) / 10 + 0e0
FROM (SELECT grid_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
             count(*) FILTER (WHERE is_storm) AS storm_days,
             100 * avg(relative) FILTER (WHERE decile = 1) AS calm_vs_month_pct,
             100 * avg(relative) FILTER (WHERE decile = 10) AS windy_vs_month_pct,
             100 * avg(relative) FILTER (WHERE is_storm) AS storm_vs_month_pct,
             avg(price) FILTER (WHERE decile = 1) - avg(price) FILTER (WHERE decile = 10) AS calm_minus_windy_p
      FROM decile_days JOIN storm_day_flags USING (grid_id, day) GROUP BY ALL)
