-- uses: judged_files, imported_records
SELECT file_id, f.grid_id, f.source, window_start, window_end, status, count(download_id) AS feed_rows,
       coalesce(sum(list_sum(numbers)), 0) AS total
FROM judged_files f LEFT JOIN imported_records ON download_id = file_id
GROUP BY ALL
