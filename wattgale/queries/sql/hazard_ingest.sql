-- uses: load_gusts, placed_areas
SELECT 'gusts' AS dataset, count(*) AS row_count, count(DISTINCT region_id) AS regions,
       min(day) AS first_day, max(day) AS last_day
FROM load_gusts
UNION ALL
SELECT 'areas', count(*), count(DISTINCT region_id), NULL, NULL FROM flood_areas LEFT JOIN placed_areas USING (code)
UNION ALL
SELECT 'warnings', count(*), NULL, min(issued)::DATE, max(issued)::DATE FROM flood_warnings
UNION ALL
SELECT 'portfolio', count(*), count(DISTINCT region_id), NULL, NULL FROM grid_regions WHERE properties IS NOT NULL
