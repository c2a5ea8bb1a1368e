SELECT * FROM archive_files WHERE modified_at < TIMESTAMP '2026-09-18'
