-- uses: loaded_window_rows, window_rows
SELECT grid_id, fact, window_start, later.download_id, coalesce(earlier.row_count, 0) AS rows_before,
       if(later.failed, rows_before, later.row_count) AS rows_after, NOT later.failed AS loaded
FROM window_rows later LEFT JOIN loaded_window_rows earlier USING (grid_id, fact, window_start)
WHERE later.loaded_at IS NULL
