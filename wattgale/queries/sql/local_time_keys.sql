SELECT grid_id, period_start_utc, period_start_local, strftime(period_start_local, '%Y%m%d')::INT AS date_key,
       (hour(period_start_local) * 2 + minute(period_start_local) // 30)::INT AS half_hour, count(*) AS records
FROM (SELECT grid_id,
             try_strptime(regexp_extract(period_from, '^\d{4}-\d\d-\d\dT\d\d:\d\d'),
                          '%Y-%m-%dT%H:%M') AS period_start_utc,
             timezone('Europe/London', timezone('UTC', period_start_utc)) AS period_start_local
      FROM regional_feed)
WHERE period_start_utc IS NOT NULL
GROUP BY ALL
