-- uses: document_entries, fuel_numbers
SELECT grid_id, period_start_utc, fuel_id, strftime(wall_clock, '%Y%m%d')::INT AS date_key,
       (hour(wall_clock) * 2 + minute(wall_clock) // 30)::INT AS half_hour,
       max(try_cast(item ->> 'perc' AS DECIMAL(4, 1))) AS share_pct
FROM (SELECT *, unnest(entry -> '$.generationmix[*]') AS item FROM document_entries WHERE source = 'generation')
JOIN fuel_numbers ON fuel = (item ->> 'fuel')
GROUP BY ALL
HAVING share_pct IS NOT NULL
