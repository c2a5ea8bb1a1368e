-- uses: latest_downloads, fact_sources, fact_times, failed_windows
WITH days AS (SELECT grid_id, fact, moment::DATE AS day, count(*) AS n FROM fact_times GROUP BY ALL)
SELECT w.grid_id, w.source, s.fact, w.window_start, w.download_id, w.loaded_at, f.grid_id IS NOT NULL AS failed,
       coalesce(sum(n), 0)::BIGINT AS row_count
FROM latest_downloads w
JOIN fact_sources s ON s.source = w.source
LEFT JOIN failed_windows f ON f.grid_id = w.grid_id AND f.source = w.source AND f.window_start = w.window_start
LEFT JOIN days d ON d.grid_id = w.grid_id AND d.fact = s.fact
                AND coalesce(d.day, w.window_start) >= w.window_start AND coalesce(d.day, w.window_start) < w.window_end
GROUP BY ALL
