WITH downloads AS (SELECT grid_id FROM archive_files),
windows AS (
    SELECT *, source <> 'capacity' AND window_end + 7 < DATE '2026-09-18' AS is_settled FROM ({expected_windows}))
SELECT w.*, file_id
FROM windows w
LEFT JOIN archive_files f
       ON is_settled AND f.grid_id = w.grid_id AND path = source || '/' || window_start || '.json'
QUALIFY row_number() OVER (PARTITION BY w.grid_id, source, window_start ORDER BY modified_at DESC, file_id DESC) = 1
