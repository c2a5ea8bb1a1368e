SELECT download_id, grid_id, source,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS document
FROM downloads
WHERE source IN ('national', 'generation', 'capacity')
