-- uses: calibrated_losses, record_years
WITH recorded AS (SELECT l.* FROM calibrated_losses l JOIN record_years y ON y.peril = l.peril AND y.year = year(day))
SELECT 'region' AS scope, region_id, peril, day, loss FROM recorded JOIN grid_regions USING (region_id)
WHERE properties IS NOT NULL
UNION ALL SELECT 'portfolio', NULL, peril, day, sum(loss) FROM recorded GROUP BY peril, day
