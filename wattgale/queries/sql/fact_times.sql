-- uses: load_national_intensity, load_national_mix, load_regional_intensity, load_regional_mix, load_weather
-- uses: load_prices, load_generation, load_capacity
SELECT grid_id, 'national_intensity' AS fact, period_start_utc AS moment FROM load_national_intensity
UNION ALL SELECT grid_id, 'national_mix', period_start_utc FROM load_national_mix
UNION ALL SELECT grid_id, 'regional_intensity', period_start_utc FROM load_regional_intensity
UNION ALL SELECT grid_id, 'regional_mix', period_start_utc FROM load_regional_mix
UNION ALL SELECT grid_id, 'weather', hour_start_utc FROM load_weather
UNION ALL SELECT grid_id, 'prices', period_start_utc FROM load_prices
UNION ALL SELECT grid_id, 'generation', period_start_utc FROM load_generation
UNION ALL SELECT grid_id, 'capacity', NULL FROM load_capacity
