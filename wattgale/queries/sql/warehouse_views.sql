-- uses: all_grids, blocking_checks, warning_checks, quality_gate, warehouse_summary, annual_mix, target_pace
-- uses: reporting_periods, region_summary, capacity_gw, region_half_hour, region_profile, wind_bands
WITH shown (grid_id, view_name, fails) AS (
    SELECT grid_id, 'quality_gate', NOT may_export FROM quality_gate
    UNION ALL SELECT grid_id, 'data_checks', coalesce(failures > 0, false) FROM blocking_checks
    UNION ALL SELECT grid_id, 'data_checks', coalesce(failures > 0, false) FROM warning_checks
    UNION ALL SELECT grid_id, 'warehouse_summary', NULL FROM warehouse_summary
    UNION ALL SELECT grid_id, 'annual_mix', NULL FROM annual_mix
    UNION ALL SELECT grid_id, 'target_pace', NULL FROM target_pace
    UNION ALL SELECT grid_id, 'reporting_periods', NULL FROM reporting_periods
    UNION ALL SELECT grid_id, 'region_summary', NULL FROM region_summary
    UNION ALL SELECT grid_id, 'capacity_gw', NULL FROM capacity_gw
    UNION ALL SELECT grid_id, 'region_half_hour', NULL FROM region_half_hour
    UNION ALL SELECT grid_id, 'region_profile', NULL FROM region_profile
    UNION ALL SELECT grid_id, 'wind_bands', NULL FROM wind_bands),
names AS (
    SELECT unnest(['quality_gate', 'data_checks', 'warehouse_summary', 'annual_mix', 'target_pace', 'reporting_periods',
                   'region_summary', 'capacity_gw', 'region_half_hour', 'region_profile', 'wind_bands']) AS view_name)
SELECT grid_id, view_name, count(shown.grid_id) AS row_count, sum(fails::INT)::BIGINT AS failing
FROM all_grids CROSS JOIN names LEFT JOIN shown USING (grid_id, view_name)
GROUP BY ALL
