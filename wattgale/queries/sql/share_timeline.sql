-- uses: target_pace, annual_mix
WITH full_years AS (
    SELECT grid_id, try_cast(period AS INT) AS year, clean_pct FROM annual_mix JOIN target_pace USING (grid_id)
    WHERE year < year(last_period_utc))
SELECT p.grid_id, y::INT AS year,
       CASE WHEN f.year IS NOT NULL THEN 'full' WHEN y = year(last_period_utc) THEN 'current'
            WHEN y = 2030 THEN 'target' ELSE 'ahead' END AS kind,
       CASE kind WHEN 'full' THEN f.clean_pct WHEN 'current' THEN clean_l12m WHEN 'target' THEN 95 END AS clean_pct
FROM target_pace p CROSS JOIN range(1900, 2031) AS years(y)
LEFT JOIN full_years f ON f.grid_id = p.grid_id AND f.year = y
WHERE y >= coalesce((SELECT min(year) FROM full_years e WHERE e.grid_id = p.grid_id), year(last_period_utc))
