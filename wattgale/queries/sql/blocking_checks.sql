-- uses: all_grids, failed_windows, load_national_intensity, load_regional_intensity, load_prices
-- uses: load_generation, load_capacity
WITH counts AS (
    SELECT grid_id,
           (SELECT count(*) FROM failed_windows f WHERE f.grid_id = g.grid_id) AS pending_loads,
           (grid_id NOT IN (SELECT grid_id FROM load_national_intensity))::BIGINT AS national_empty,
           (SELECT count(*) FROM load_national_intensity f WHERE f.grid_id = g.grid_id
                AND (forecast NOT BETWEEN 0 AND 1000 OR actual NOT BETWEEN 0 AND 1000))
           + (SELECT count(*) FROM load_regional_intensity f WHERE f.grid_id = g.grid_id
                AND intensity NOT BETWEEN 0 AND 1000) AS intensity_range,
           (SELECT count(*) FROM load_prices f WHERE f.grid_id = g.grid_id
                AND (price_p_kwh < -100 OR price_p_kwh > 500)) AS price_range,
           (grid_id NOT IN (SELECT grid_id FROM load_generation))::BIGINT AS generation_empty,
           4 - (SELECT count(*) FROM (SELECT grid_id FROM load_capacity GROUP BY grid_id, technology
                                      HAVING count(DISTINCT basis) = 3) f
                                      WHERE f.grid_id = g.grid_id) AS capacity_incomplete
    FROM all_grids g)
SELECT grid_id, check_name, true AS is_blocking, failures
FROM counts UNPIVOT (failures FOR check_name IN (
    pending_loads, national_empty, intensity_range, price_range, generation_empty, capacity_incomplete))
