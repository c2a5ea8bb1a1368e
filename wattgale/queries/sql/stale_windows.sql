-- uses: expected_windows, latest_downloads
SELECT *, (row_number() OVER (PARTITION BY grid_id ORDER BY list_position(
           ['national', 'generation', 'regional', 'weather', 'prices', 'megawatts', 'capacity'], source),
           window_start))::INT AS fetch_order
FROM (SELECT e.*,
             CASE WHEN download_id IS NULL THEN 'missing'
                  WHEN source = 'capacity' AND fetched_at < TIMESTAMP '2026-09-11 06:00:00' THEN 'expired'
                  WHEN source <> 'capacity' AND fetched_at < d.window_end + INTERVAL 7 DAY
                      THEN 'unsettled' END AS reason,
             fetched_at
      FROM expected_windows e LEFT JOIN latest_downloads d USING (grid_id, source, window_start))
WHERE reason IS NOT NULL
