-- uses: region_profile
SELECT grid_id, region_id, season, first(hour_uk ORDER BY clean_pct DESC, hour_uk) AS cleanest_hour,
       first(hour_uk ORDER BY clean_pct, hour_uk) AS dirtiest_hour,
       first(hour_uk ORDER BY price DESC, hour_uk) FILTER (WHERE price IS NOT NULL) AS dearest_hour,
       coalesce(dirtiest_hour IN (16, 17, 18) AND dearest_hour IN (16, 17, 18), false) AS worst_in_peak,
       cleanest_hour BETWEEN 10 AND 15 AS cleanest_at_midday
FROM region_profile
GROUP BY grid_id, region_id, season
