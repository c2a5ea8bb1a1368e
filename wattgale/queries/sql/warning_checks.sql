-- uses: all_grids, incomplete_periods, load_national_intensity, load_generation
WITH found AS (
    SELECT grid_id, check_name, count(*) AS failures FROM incomplete_periods GROUP BY ALL
    UNION ALL
    SELECT grid_id, name, date_diff('second', min(period_start_utc), max(period_start_utc)) // 1800 + 1
                          - count(DISTINCT period_start_utc)
    FROM (SELECT grid_id, 'national_gaps' AS name, period_start_utc FROM load_national_intensity
          UNION ALL SELECT grid_id, 'generation_gaps', period_start_utc FROM load_generation) GROUP BY grid_id, name
    UNION ALL
    SELECT grid_id, 'late_actuals', count(*) FROM load_national_intensity
    WHERE actual IS NULL AND period_start_utc < TIMESTAMP '2026-09-11 06:00:00' GROUP BY grid_id
    UNION ALL
    SELECT grid_id, 'negative_generation', count(*) FROM load_generation
    WHERE mw < 0 AND fuel_id NOT IN (6, 10) GROUP BY grid_id),
checks AS (
    SELECT unnest(['national_gaps', 'generation_gaps', 'late_actuals', 'mix_total', 'region_coverage',
                   'weather_coverage', 'price_coverage', 'negative_generation']) AS check_name)
SELECT grid_id, check_name, false AS is_blocking,
       CASE WHEN check_name LIKE '%gaps' THEN failures ELSE coalesce(failures, 0) END AS failures
FROM all_grids CROSS JOIN checks LEFT JOIN found USING (grid_id, check_name)
