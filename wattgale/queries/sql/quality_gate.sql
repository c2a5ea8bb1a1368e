-- uses: blocking_checks, warning_checks
SELECT grid_id, (count(*) FILTER (WHERE is_blocking AND failures <= 0))::INT AS blocking_passed,
       (count(*) FILTER (WHERE is_blocking AND failures > 0))::INT AS blocking_failed,
       (count(*) FILTER (WHERE NOT is_blocking AND failures > 0))::INT AS warnings,
       coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (WHERE failures > 0), '') AS failed_checks,
       blocking_failed = 0 AS may_export
FROM (SELECT * FROM blocking_checks UNION ALL SELECT * FROM warning_checks)
GROUP BY grid_id
