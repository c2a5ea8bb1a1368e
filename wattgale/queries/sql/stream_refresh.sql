-- uses: window_rows
SELECT grid_id, source, window_start, download_id, NOT failed AS loaded,
       (sum(row_count) FILTER (WHERE NOT failed))::BIGINT AS row_count
FROM window_rows
GROUP BY ALL
