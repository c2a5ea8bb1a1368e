-- uses: regional_records, latest_downloads
SELECT *, timezone('Europe/London', timezone('UTC', period_start_utc)) AS wall_clock,
       strftime(wall_clock, '%Y%m%d')::INT AS date_key,
       (hour(wall_clock) * 2 + minute(wall_clock) // 30)::INT AS half_hour
FROM regional_records SEMI JOIN latest_downloads USING (download_id)
