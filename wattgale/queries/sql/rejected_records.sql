-- uses: latest_downloads
WITH weather AS (
    SELECT w.*, hourly, [len(hourly.time), len(hourly.wind_speed_100m), len(hourly.shortwave_radiation),
                         len(hourly.temperature_2m)] AS sizes
    FROM weather_feed JOIN latest_downloads w USING (download_id) WHERE source = 'weather'),
gusts AS (SELECT *, [len(daily.time), len(daily.wind_gusts_10m_max)] AS sizes FROM gust_feed),
prices AS (
    SELECT w.grid_id, region_id, rates, greatest(window_start, valid_from) AS first_day,
           least(window_end, valid_to) AS end_day
    FROM price_feed JOIN latest_downloads w USING (download_id) LEFT JOIN grid_regions USING (tariff_letter)
    WHERE source = 'prices'),
listed AS (
    SELECT 'weather' AS feed, grid_id AS owner_id, sizes, window_start AS first_day, window_end AS end_day,
           NULL AS region_id, hourly.time AS stamps,
           [isfinite(v[1]) OR isfinite(v[2]) OR isfinite(v[3])
            FOR v IN list_zip(hourly.wind_speed_100m, hourly.shortwave_radiation, hourly.temperature_2m)] AS usable
    FROM weather
    UNION ALL
    SELECT 'gusts', site_id, sizes, NULL, NULL, NULL, [day || 'T00:00' FOR day IN daily.time],
           [isfinite(gust) FOR gust IN daily.wind_gusts_10m_max]
    FROM gusts
    UNION ALL
    SELECT 'prices', grid_id, [0], first_day, end_day, region_id, [rate."from" FOR rate IN rates],
           [try_cast(rate.p::VARCHAR AS DECIMAL(7, 3)) IS NOT NULL FOR rate IN rates]
    FROM prices),
judged AS (
    SELECT *, CASE WHEN list_count(sizes) < len(sizes) THEN 'null_list'
                   WHEN list_min(sizes) < list_max(sizes) THEN 'unequal_lists'
                   WHEN feed = 'prices' AND region_id IS NULL THEN 'unknown_letter' END AS reason
    FROM listed),
positions AS (
    SELECT feed, owner_id, region_id,
           try_strptime(regexp_extract(stamp, '^\d{4}-\d\d-\d\dT\d\d:\d\d'), '%Y-%m-%dT%H:%M') AS moment,
           CASE WHEN moment IS NULL THEN 'bad_time' WHEN moment < first_day OR moment >= end_day THEN 'outside_dates'
                WHEN has_value IS NOT TRUE THEN 'no_value' END AS fault
    FROM (SELECT * EXCLUDE (stamps, usable), unnest(stamps) AS stamp, unnest(usable) AS has_value
          FROM judged WHERE reason IS NULL)),
dropped AS (
    SELECT feed, owner_id, reason, true AS whole_row FROM judged WHERE reason IS NOT NULL
    UNION ALL
    SELECT feed, owner_id, coalesce(fault, 'repeat'), false FROM positions
    QUALIFY fault IS NOT NULL
         OR feed = 'prices' AND row_number() OVER (PARTITION BY feed, owner_id, region_id, moment, fault) > 1)
SELECT *, count(*) AS records FROM dropped GROUP BY ALL
