-- uses: calibration_scales, storm_losses, flood_losses
SELECT 'storm' AS peril, region_id, day, loss * storm_scale AS loss FROM storm_losses, calibration_scales
WHERE storm_scale > 0
UNION ALL
SELECT 'flood', region_id, day, loss * flood_scale FROM flood_losses, calibration_scales WHERE flood_scale > 0
