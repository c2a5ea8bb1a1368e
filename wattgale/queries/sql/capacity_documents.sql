-- uses: parsed_documents, latest_downloads
SELECT grid_id, document FROM parsed_documents SEMI JOIN latest_downloads USING (download_id) WHERE source = 'capacity'
