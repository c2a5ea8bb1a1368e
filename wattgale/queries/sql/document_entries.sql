-- uses: latest_downloads, parsed_documents
SELECT grid_id, source, window_start, position, entry,
       try_strptime(regexp_extract(entry ->> 'from', '^\d{4}-\d\d-\d\dT\d\d:\d\d'),
                    '%Y-%m-%dT%H:%M') AS period_start_utc,
       timezone('Europe/London', timezone('UTC', period_start_utc)) AS wall_clock
FROM (SELECT w.*, unnest(document -> '$.data[*]') AS entry, generate_subscripts(document -> '$.data[*]', 1) AS position
      FROM latest_downloads w JOIN parsed_documents USING (download_id))
WHERE period_start_utc >= window_start AND period_start_utc < window_end
