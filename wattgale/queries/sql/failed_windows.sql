-- uses: latest_downloads, parsed_documents, document_entries, unversioned_prices
SELECT w.grid_id, w.source, w.window_start, download_id, if(document IS NULL, 'unreadable', 'no rows') AS reason
FROM latest_downloads w JOIN parsed_documents USING (download_id)
WHERE document IS NULL
   OR w.source = 'national' AND NOT EXISTS (
      SELECT 1 FROM document_entries e
      WHERE e.grid_id = w.grid_id AND e.source = w.source AND e.window_start = w.window_start)
UNION ALL
SELECT grid_id, source, window_start, download_id, 'no version'
FROM latest_downloads
WHERE source = 'prices' AND download_id IN (SELECT * FROM unversioned_prices)
