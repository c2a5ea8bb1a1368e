WITH downloads AS (SELECT 1 AS grid_id),
calendar AS (SELECT source, window_start, window_end FROM ({expected_windows})),
listed AS (
    SELECT f.*, source, window_start, if(source = 'capacity', modified_at::DATE, window_end) AS window_end,
           (CASE WHEN json_valid(body) THEN body::JSON END) -> CASE source
               WHEN 'capacity' THEN '$.adequacy' WHEN 'weather' THEN '$' WHEN 'prices' THEN '$.parts'
               WHEN 'megawatts' THEN '$.result.records' ELSE '$.data' END AS items
    FROM archive_files f
    LEFT JOIN calendar ON regexp_replace(path, '^_unsettled/', '') = source || '/' || window_start || '.json')
SELECT *, CASE WHEN source IS NULL THEN 'ignored' WHEN json_type(items) = 'ARRAY' THEN 'imported'
               ELSE 'quarantined' END AS status
FROM listed
