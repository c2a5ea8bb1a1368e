-- uses: load_capacity
SELECT grid_id, technology, basis, year, source_name, sign(capacity_mw) * ((abs(capacity_mw) + 50) // 100) / 10 AS gw
FROM load_capacity
