-- uses: merge_versions, expected_windows
SELECT grid_id, window_start, code, greatest(window_start, on_sale) AS valid_from,
       least(window_end, next_sale) AS valid_to
FROM (SELECT *, lead(on_sale) OVER (PARTITION BY grid_id ORDER BY on_sale, code) AS next_sale FROM merge_versions)
JOIN expected_windows USING (grid_id)
WHERE source = 'prices' AND valid_from < valid_to
