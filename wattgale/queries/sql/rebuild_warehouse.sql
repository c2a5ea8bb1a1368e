-- uses: archive_windows, final_files
WITH loaded AS (
    WITH archive_files AS (SELECT * FROM final_files) SELECT * FROM ({imported_window_rows}) WHERE NOT failed)
SELECT grid_id, source, window_start, window_end,
       CASE WHEN NOT is_settled THEN 'unsettled' WHEN file_id IS NULL THEN 'missing'
            WHEN download_id IS NULL THEN 'broken' ELSE 'restored' END AS state,
       file_id, if(source = 'megawatts', 0, coalesce(row_count, 0)) AS rows_before, coalesce(row_count, 0) AS rows_after
FROM archive_windows LEFT JOIN loaded USING (grid_id, source, window_start)
