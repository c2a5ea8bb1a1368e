-- uses: capacity_gw
WITH exact AS (SELECT *, gw::DECIMAL(18, 1) AS amount FROM capacity_gw)
SELECT grid_id, technology, a.year AS built_year, a.gw AS built_gw, o.gw AS outlook_gw, t.gw AS target_gw,
       (t.amount - o.amount)::DOUBLE AS shortfall_gw, (o.amount * 10) / nullif(t.amount * 10, 0) AS ratio,
       CASE WHEN ratio >= 1 THEN 'on pace' WHEN ratio >= 0.8 THEN 'a little behind'
            WHEN ratio < 0.8 THEN 'well behind' END AS status,
       ratio IS NOT NULL AND row_number() OVER (PARTITION BY grid_id ORDER BY ratio NULLS LAST,
           list_position(['Offshore wind', 'Onshore wind', 'Solar', 'Batteries'], technology)) = 1 AS is_furthest_behind
FROM (SELECT * FROM exact WHERE basis = 'actual' QUALIFY year = max(year) OVER (PARTITION BY grid_id, technology)) a
JOIN (SELECT * FROM exact WHERE basis = 'outlook') o USING (grid_id, technology)
JOIN (SELECT * FROM exact WHERE basis = 'target') t USING (grid_id, technology)
