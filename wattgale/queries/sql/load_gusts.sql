SELECT region_id, site_id, try_strptime(regexp_extract(stamp, '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d')::DATE AS day, gust_ms
FROM (SELECT region_id, site_id, unnest(daily.time) AS stamp, unnest(daily.wind_gusts_10m_max) AS gust_ms
      FROM gust_feed WHERE len(daily.time) = len(daily.wind_gusts_10m_max))
WHERE day IS NOT NULL AND isfinite(gust_ms)
