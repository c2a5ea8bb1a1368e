-- uses: loaded_downloads
WITH downloads AS (SELECT * FROM loaded_downloads)
SELECT * FROM ({window_rows})
