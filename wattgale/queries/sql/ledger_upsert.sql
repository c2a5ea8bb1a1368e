-- uses: latest_downloads
SELECT w.* EXCLUDE (superseded),
       CASE WHEN w.loaded_at IS NOT NULL THEN 'kept'
            WHEN EXISTS (SELECT 1 FROM downloads d WHERE d.loaded_at IS NOT NULL AND d.grid_id = w.grid_id
                         AND d.source = w.source AND d.window_start = w.window_start) THEN 'replaced'
            ELSE 'inserted' END AS action
FROM latest_downloads w
