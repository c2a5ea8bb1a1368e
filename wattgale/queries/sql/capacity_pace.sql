-- uses: capacity_gw, capacity_status
SELECT grid_id, technology, year AS first_year, gw AS first_gw, built_year, built_gw,
       (built_gw - gw) / nullif(built_year - year, 0) AS past_pace,
       (target_gw - built_gw) / nullif(2030 - built_year, 0) AS needed_pace
FROM capacity_status JOIN capacity_gw USING (grid_id, technology)
WHERE basis = 'actual'
QUALIFY year = min(year) OVER (PARTITION BY grid_id, technology)
