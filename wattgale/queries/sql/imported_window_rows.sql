-- uses: judged_files, imported_records
WITH downloads AS (
    SELECT file_id AS download_id, grid_id, source, window_start, window_end, 0 AS compressed_bytes,
           modified_at AS fetched_at, NULL::TIMESTAMP AS loaded_at, body
    FROM judged_files WHERE status = 'imported'),
regional_feed AS (
    SELECT download_id, grid_id, period_from, try_cast((record -> 'regionid')::VARCHAR AS BIGINT) AS region_id,
           struct_pack(forecast := try_cast((record -> '$.intensity.forecast')::VARCHAR AS INT),
                       index := (record ->> '$.intensity.index')) AS intensity,
           [struct_pack(fuel := (item ->> 'fuel'), perc := try_cast(json_extract(item, 'perc')::VARCHAR AS DOUBLE))
            FOR item IN json_extract(record, '$.generationmix[*]')] AS generationmix
    FROM imported_records WHERE source = 'regional'),
weather_feed AS (
    SELECT download_id, grid_id, position AS point_id,
           struct_pack(
               time := (record ->> '$.hourly.time[*]'), wind_speed_100m := numbers,
               shortwave_radiation := [try_cast(v::VARCHAR AS DOUBLE)
                                       FOR v IN json_extract(record, '$.hourly.shortwave_radiation[*]')],
               temperature_2m := [try_cast(v::VARCHAR AS DOUBLE)
                                  FOR v IN json_extract(record, '$.hourly.temperature_2m[*]')]) AS hourly
    FROM imported_records WHERE source = 'weather'),
price_feed AS (
    SELECT download_id, grid_id, row_number() OVER (PARTITION BY download_id ORDER BY position, letter_no) AS entry_no,
           product, valid_from, valid_to, tariff_letter,
           [struct_pack("from" := (item ->> 'from'), p := try_cast(json_extract(item, 'p')::VARCHAR AS DOUBLE))
            FOR item IN json_extract(record, '$[*]')] AS rates
    FROM imported_records WHERE source = 'prices'),
megawatt_feed AS (
    SELECT download_id, grid_id, record ->> 'DATETIME' AS period_from,
           unnest(from_json(record, '{"GAS": "TEXT", "COAL": "TEXT", "NUCLEAR": "TEXT", "WIND": "TEXT",
               "WIND_EMB": "TEXT", "HYDRO": "TEXT", "IMPORTS": "TEXT", "BIOMASS": "TEXT", "OTHER": "TEXT",
               "SOLAR": "TEXT", "STORAGE": "TEXT"}'))
    FROM imported_records WHERE source = 'megawatts')
SELECT grid_id, source, window_start, download_id, failed, sum(row_count)::BIGINT AS row_count
FROM ({window_rows})
GROUP BY ALL
