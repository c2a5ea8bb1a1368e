-- uses: all_grids, fact_sources, loaded_window_rows, window_rows
SELECT grid_id, fact, coalesce(sum(if(later.failed, earlier.row_count, later.row_count)), 0)::BIGINT AS row_count,
       count(*) FILTER (WHERE later.failed) AS failed_windows,
       coalesce(sum(earlier.row_count) FILTER (WHERE later.loaded_at IS NULL AND NOT later.failed), 0)::BIGINT
           AS replaced_rows
FROM all_grids CROSS JOIN fact_sources
LEFT JOIN window_rows later USING (grid_id, fact)
LEFT JOIN loaded_window_rows earlier USING (grid_id, fact, window_start)
GROUP BY ALL
