-- uses: judged_files, earlier_files, imported_window_rows
WITH earlier AS (WITH archive_files AS (SELECT * FROM earlier_files) SELECT * FROM ({imported_window_rows})),
windows AS (
    SELECT grid_id, source, window_start, count(*) FILTER (WHERE status = 'imported') AS imported,
           count(*) FILTER (WHERE status = 'quarantined') AS quarantined
    FROM judged_files WHERE status <> 'ignored' GROUP BY ALL)
SELECT windows.*, later.download_id,
       CASE WHEN later.download_id IS NOT DISTINCT FROM earlier.download_id THEN 'kept'
            WHEN earlier.download_id IS NULL THEN 'added' ELSE 'revised' END AS action,
       coalesce(earlier.row_count, 0) AS rows_before,
       if(later.failed, rows_before, coalesce(later.row_count, 0)) AS rows_after,
       coalesce(NOT later.failed, false) AS loaded
FROM windows
LEFT JOIN imported_window_rows later USING (grid_id, source, window_start)
LEFT JOIN earlier USING (grid_id, source, window_start)
