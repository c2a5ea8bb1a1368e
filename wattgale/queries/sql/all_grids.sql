SELECT DISTINCT grid_id FROM downloads
