-- uses: fuel_ranking, target_pace
SELECT grid_id, fuel_group, min(year) AS first_year, first(share_pct ORDER BY year) AS first_pct,
       first(year ORDER BY share_pct DESC, year) AS peak_year, max(share_pct) AS peak_pct,
       max(year) AS latest_year, last(share_pct ORDER BY year) AS latest_pct
FROM (SELECT *, try_cast(period AS INT) AS year FROM fuel_ranking) JOIN target_pace USING (grid_id)
WHERE year < year(last_period_utc) AND share_pct IS NOT NULL
GROUP BY ALL
