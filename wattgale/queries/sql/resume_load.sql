-- uses: window_rows
SELECT grid_id, source, count(DISTINCT window_start) AS windows,
       count(DISTINCT window_start) FILTER (WHERE failed OR source NOT IN ('national', 'generation'))
           AS pending_at_stop,
       count(DISTINCT window_start) FILTER (WHERE failed) AS pending_at_end, sum(row_count)::BIGINT AS row_count
FROM window_rows
GROUP BY grid_id, source
