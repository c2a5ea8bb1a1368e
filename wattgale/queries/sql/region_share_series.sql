-- uses: region_summary, target_pace, annual_mix
SELECT grid_id, region_id, period,
       CASE WHEN period = 'L12M'
            THEN year(last_period_utc) + (month(last_period_utc) - 1) / 12 - 0.5 + day(last_period_utc) / 365
            ELSE try_cast(period AS INT) + 0.5 END AS x,
       r.clean_pct, a.clean_pct AS grid_clean_pct
FROM region_summary r JOIN target_pace USING (grid_id) LEFT JOIN annual_mix a USING (grid_id, period)
WHERE period = 'L12M' OR try_cast(period AS INT) >= 2019 AND try_cast(period AS INT) < year(last_period_utc)
