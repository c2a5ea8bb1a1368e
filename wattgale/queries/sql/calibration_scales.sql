-- uses: storm_calibration, storm_losses, flood_losses
SELECT storm_calibration.*, greatest(storm_scale, 0) * year_index AS storm_2023, year_warnings AS warnings_2023,
       (863000000 - storm_2023) / nullif(warnings_2023, 0) AS flood_scale,
       coalesce(storm_scale > 0 AND flood_scale > 0, false) AS is_valid
FROM storm_calibration,
     (SELECT coalesce(sum(loss), 0) AS year_index FROM storm_losses WHERE year(day) = 2023),
     (SELECT coalesce(sum(warnings), 0)::BIGINT AS year_warnings FROM flood_losses WHERE year(day) = 2023)
