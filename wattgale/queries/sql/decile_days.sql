-- uses: relative_price
WITH edges AS (
    SELECT grid_id, quantile_cont(wind, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM relative_price
    GROUP BY ALL)
SELECT relative_price.*, (1 + len(list_filter(edges, lambda edge: wind - edge > 1e-9)))::INT AS decile
FROM relative_price JOIN edges USING (grid_id)
