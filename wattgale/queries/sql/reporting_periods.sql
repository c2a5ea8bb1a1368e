-- uses: load_regional_intensity
WITH latest AS (
    SELECT grid_id, strptime(max(date_key)::VARCHAR, '%Y%m%d') AS last_day FROM load_regional_intensity GROUP BY ALL)
SELECT grid_id, year(day)::VARCHAR AS period, strftime(min(day), '%Y%m%d')::INT AS from_key,
       strftime(max(day), '%Y%m%d')::INT AS to_key
FROM latest JOIN generate_series(DATE '2018-05-11', DATE '2030-12-31', INTERVAL 1 DAY) AS days(day) ON day <= last_day
GROUP BY ALL
UNION ALL
SELECT grid_id, 'L12M', strftime(last_day - INTERVAL 1 YEAR + INTERVAL 1 DAY, '%Y%m%d')::INT,
       strftime(last_day, '%Y%m%d')::INT
FROM latest
