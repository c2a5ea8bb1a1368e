-- uses: loaded_window_rows, latest_downloads
WITH held AS (SELECT grid_id, source, sum(row_count)::BIGINT AS total FROM loaded_window_rows GROUP BY ALL)
SELECT grid_id, source, count(*) AS windows, count(*) - count(loaded_at) AS not_loaded,
       min(window_start) AS first_window, max(window_end) AS last_window,
       round(sum(compressed_bytes) / 1048576, 1) AS mib_compressed, coalesce(max(total), 0) AS fact_rows
FROM latest_downloads LEFT JOIN held USING (grid_id, source)
GROUP BY ALL
