-- uses: archive_windows
SELECT * FROM archive_files WHERE file_id IN (SELECT file_id FROM archive_windows)
