-- uses: load_generation
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS day, year(d)::INT AS year, month(d)::INT AS month,
           strftime(d, '%b') AS month_name, isodow(d)::INT AS day_of_week, strftime(d, '%a') AS day_name,
           isodow(d) > 5 AS is_weekend,
           CASE WHEN month(d) IN (3, 4, 5) THEN 'Spring' WHEN month(d) IN (6, 7, 8) THEN 'Summer'
                WHEN month(d) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS season
    FROM generate_series(DATE '2009-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS series(d))
SELECT days.*, count(DISTINCT grid_id) AS grids, count(grid_id) AS half_hours
FROM days LEFT JOIN (SELECT DISTINCT date_key, grid_id, period_start_utc FROM load_generation) USING (date_key)
GROUP BY ALL
