SELECT 'storm' AS peril, year::INT AS year FROM range(1979, 2026) AS years(year)
UNION ALL SELECT 'flood', year::INT FROM range(2006, 2026) AS years(year)
