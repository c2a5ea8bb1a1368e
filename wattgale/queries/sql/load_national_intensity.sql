-- uses: document_entries
SELECT grid_id, period_start_utc, wall_clock AS period_start_local, strftime(wall_clock, '%Y%m%d')::INT AS date_key,
       (hour(wall_clock) * 2 + minute(wall_clock) // 30)::INT AS half_hour,
       CASE WHEN reading.forecast BETWEEN 0 AND 1000 THEN reading.forecast END AS forecast,
       CASE WHEN reading.actual BETWEEN 0 AND 1000 THEN reading.actual END AS actual,
       reading.index AS intensity_index
FROM (SELECT *, from_json(entry -> 'intensity', '{"forecast": "INT", "actual": "INT", "index": "VARCHAR"}') AS reading
      FROM document_entries WHERE source = 'national')
QUALIFY row_number() OVER (PARTITION BY grid_id, period_start_utc ORDER BY position) = 1
