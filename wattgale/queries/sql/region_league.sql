-- uses: region_summary
SELECT grid_id, region_id, region_name, clean_pct,
       (row_number() OVER (PARTITION BY grid_id ORDER BY clean_pct DESC, region_id))::INT AS position,
       position <= 3 AS is_top,
       row_number() OVER (PARTITION BY grid_id ORDER BY clean_pct, region_id DESC) <= 3 AS is_bottom
FROM region_summary
WHERE period = 'L12M' AND NOT is_aggregate AND clean_pct IS NOT NULL
