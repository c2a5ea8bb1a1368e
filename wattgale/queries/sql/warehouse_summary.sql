-- uses: latest_downloads, fact_times
WITH held AS (
    SELECT grid_id, count(DISTINCT source) AS sources, count(*) AS api_downloads,
           round(sum(compressed_bytes) / 1048576, 1) AS mib_compressed
    FROM latest_downloads GROUP BY ALL)
SELECT grid_id, min(moment) FILTER (WHERE fact = 'generation') AS first_period_utc,
       max(moment) FILTER (WHERE fact = 'generation') AS last_period_utc,
       count(*) FILTER (WHERE fact = 'generation') AS generation_rows,
       count(*) FILTER (WHERE fact = 'national_intensity') AS national_intensity_rows,
       count(*) FILTER (WHERE fact = 'national_mix') AS national_mix_rows,
       count(*) FILTER (WHERE fact = 'regional_intensity') AS regional_intensity_rows,
       count(*) FILTER (WHERE fact = 'regional_mix') AS regional_mix_rows,
       count(*) FILTER (WHERE fact = 'weather') AS weather_rows, count(*) FILTER (WHERE fact = 'prices') AS prices_rows,
       count(*) FILTER (WHERE fact = 'capacity') AS capacity_rows, sources, api_downloads, mib_compressed
FROM held LEFT JOIN fact_times USING (grid_id)
GROUP BY ALL
