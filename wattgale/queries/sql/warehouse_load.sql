-- uses: all_grids, fact_sources, window_rows
SELECT grid_id, fact, coalesce(sum(row_count), 0)::BIGINT AS row_count, count(*) FILTER (WHERE failed) AS failed_windows
FROM all_grids CROSS JOIN fact_sources LEFT JOIN window_rows USING (grid_id, fact)
GROUP BY ALL
