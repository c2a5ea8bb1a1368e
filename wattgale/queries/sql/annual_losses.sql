-- uses: record_years, calibrated_losses
SELECT y.peril, year, r.region_id, coalesce(sum(l.loss), 0) AS loss,
       avg(coalesce(sum(l.loss), 0)) OVER (PARTITION BY y.peril, r.region_id) AS eal
FROM record_years y CROSS JOIN grid_regions r
LEFT JOIN calibrated_losses l ON l.peril = y.peril AND year(day) = year AND l.region_id = r.region_id
WHERE properties IS NOT NULL
GROUP BY y.peril, year, r.region_id
