-- uses: annual_losses, backtest, variant_losses, price_wind_summary
WITH regions AS (
    SELECT sum(eal) AS eal FROM (SELECT DISTINCT peril, region_id, eal FROM annual_losses) GROUP BY region_id)
SELECT 'regions' AS output, count(*) AS records, coalesce(sum(eal), 0) AS total FROM regions
UNION ALL SELECT 'portfolio', 1, coalesce(sum(eal), 0) FROM regions
UNION ALL SELECT 'checks', count(*), coalesce(sum(model), 0) FROM backtest
UNION ALL SELECT 'sensitivity', count(*), coalesce(sum(eal), 0) FROM variant_losses
UNION ALL SELECT 'prices', count(*), coalesce(sum(days), 0) FROM price_wind_summary
UNION ALL SELECT 'meta', 1, 100000
