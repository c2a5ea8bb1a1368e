SELECT grid_id, source, window_start, window_end, download_id, compressed_bytes, fetched_at, loaded_at,
       count(*) OVER (PARTITION BY grid_id, source, window_start) - 1 AS superseded
FROM downloads
QUALIFY row_number() OVER (PARTITION BY grid_id, source, window_start ORDER BY fetched_at DESC, download_id DESC) = 1
