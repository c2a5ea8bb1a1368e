-- uses: scope_losses
WITH scopes AS (SELECT 'region' AS scope, region_id FROM grid_regions WHERE properties IS NOT NULL
                UNION ALL SELECT 'portfolio', NULL),
perils(peril, years) AS (VALUES ('storm', 47), ('flood', 20))
SELECT s.scope, s.region_id, p.peril, count(loss) AS loss_days, count(loss) / years AS per_year,
       coalesce(avg(loss), 0) AS mean_loss, coalesce(max(loss), 0) AS max_loss
FROM scopes s CROSS JOIN perils p
LEFT JOIN scope_losses l ON l.peril = p.peril AND l.region_id IS NOT DISTINCT FROM s.region_id
GROUP BY s.scope, s.region_id, p.peril, years
