-- uses: fact_sources
SELECT 'dim_date' AS table_name, DATE '2030-12-31' - DATE '2009-01-01' + 1 AS row_count
UNION ALL SELECT 'dim_region', count(*) FROM grid_regions
UNION ALL SELECT 'dim_weather_point', count(DISTINCT point_id) FROM weather_feed
UNION ALL SELECT 'dim_fuel', 10
UNION ALL SELECT 'ledger', 0
UNION ALL SELECT fact, 0 FROM fact_sources
