-- uses: judged_files
WITH items AS (
    SELECT file_id AS download_id, grid_id, source, unnest(items -> '$[*]') AS item,
           generate_subscripts(items -> '$[*]', 1) AS position
    FROM judged_files WHERE status = 'imported'),
records AS (
    SELECT * EXCLUDE (item), item AS record FROM items WHERE source IN ('weather', 'megawatts')
    UNION ALL BY NAME
    SELECT * EXCLUDE (item), item ->> 'from' AS period_from, unnest(item -> '$.regions[*]') AS record
    FROM items WHERE source = 'regional'
    UNION ALL BY NAME
    SELECT * EXCLUDE (item), item ->> 'product' AS product, try_cast(item ->> 'from' AS DATE) AS valid_from,
           try_cast(item ->> 'to' AS DATE) AS valid_to, unnest(json_keys(item, '$.regions')) AS tariff_letter,
           unnest(item -> '$.regions.*') AS record, generate_subscripts(item -> '$.regions.*', 1) AS letter_no
    FROM items WHERE source = 'prices')
SELECT *,
       [CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END
        FOR value IN CASE source WHEN 'regional' THEN json_extract(record, '$.generationmix[*].perc')
                                 WHEN 'prices' THEN json_extract(record, '$[*].p')
                                 ELSE json_extract(record, '$.hourly.wind_speed_100m[*]') END] AS numbers
FROM records WHERE source = 'prices' OR json_type(record) = 'OBJECT'
