-- uses: wind_bands
SELECT grid_id, region_id, c.gas_pct AS calm_gas_pct, w.gas_pct AS windy_gas_pct, c.half_hours / 2 AS calm_hours,
       w.half_hours / 2 AS windy_hours, floor(c.price::DECIMAL(18, 2) - w.price::DECIMAL(18, 2) + 0.5)::INT
           AS calm_premium
FROM wind_bands c JOIN wind_bands w USING (grid_id, region_id)
WHERE c.band = 'Calm' AND w.band = 'Windy'
