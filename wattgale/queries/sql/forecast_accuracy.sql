-- uses: load_national_intensity
SELECT grid_id, date_trunc('month', period_start_local)::DATE AS month, count(*) AS half_hours,
       count(forecast + actual) AS scored, avg(actual) FILTER (WHERE forecast IS NOT NULL) AS mean_actual,
       avg(forecast - actual) AS bias, avg(abs(forecast - actual)) AS mae, sqrt(avg((forecast - actual) ** 2)) AS rmse
FROM load_national_intensity
GROUP BY ALL
