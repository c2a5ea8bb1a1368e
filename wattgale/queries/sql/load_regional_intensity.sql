-- uses: current_regional_records
SELECT grid_id, period_start_utc, region_id, date_key, half_hour,
       max(r.intensity.forecast) AS intensity, max(r.intensity.index) AS intensity_index
FROM current_regional_records r
GROUP BY ALL
