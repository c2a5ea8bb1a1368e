-- uses: latest_downloads, unversioned_prices
WITH rates AS (
    SELECT *,
           try_strptime(regexp_extract(rate."from", '^\d{4}-\d\d-\d\dT\d\d:\d\d'), '%Y-%m-%dT%H:%M')
               AS period_start_utc,
           timezone('Europe/London', timezone('UTC', period_start_utc)) AS wall_clock,
           try_cast(rate.p::VARCHAR AS DECIMAL(7, 3)) AS price_p_kwh
    FROM (SELECT w.*, region_id, entry_no, product, valid_from, valid_to,
                 unnest(rates) AS rate, generate_subscripts(rates, 1) AS position
          FROM price_feed JOIN latest_downloads w USING (download_id) JOIN grid_regions USING (tariff_letter)
          WHERE source = 'prices' AND download_id NOT IN (SELECT * FROM unversioned_prices)))
SELECT grid_id, period_start_utc, region_id, strftime(wall_clock, '%Y%m%d')::INT AS date_key,
       (hour(wall_clock) * 2 + minute(wall_clock) // 30)::INT AS half_hour, price_p_kwh, product AS product_code
FROM rates
WHERE price_p_kwh IS NOT NULL AND period_start_utc >= greatest(valid_from, window_start)
  AND period_start_utc < least(valid_to, window_end)
QUALIFY row_number() OVER (PARTITION BY grid_id, period_start_utc, region_id ORDER BY entry_no, position) = 1
