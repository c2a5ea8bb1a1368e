-- uses: load_generation
WITH readings AS (
    SELECT * FROM (SELECT *, max(period_start_utc) OVER (PARTITION BY grid_id) AS latest FROM load_generation)
    WHERE fuel_id <> 6),
labelled AS (
    SELECT *, (date_key // 10000)::VARCHAR AS period FROM readings
    UNION ALL SELECT *, 'L12M' FROM readings WHERE period_start_utc > latest - INTERVAL 1 YEAR
    UNION ALL SELECT *, 'P12M' FROM readings
              WHERE period_start_utc > latest - INTERVAL 2 YEAR AND period_start_utc <= latest - INTERVAL 1 YEAR),
exact AS (
    SELECT grid_id, period, count(DISTINCT period_start_utc) AS half_hours, sum(mw) / 2000000 AS generated_twh,
           100 * sum(mw) FILTER (WHERE fuel_id = 1) / nullif(sum(mw), 0) AS wind_pct,
           100 * sum(mw) FILTER (WHERE fuel_id = 2) / nullif(sum(mw), 0) AS solar_pct,
           100 * sum(mw) FILTER (WHERE fuel_id = 5) / nullif(sum(mw), 0) AS nuclear_pct,
           100 * sum(mw) FILTER (WHERE fuel_id IN (3, 4)) / nullif(sum(mw), 0) AS other_clean_pct,
           100 * sum(mw) FILTER (WHERE fuel_id = 8) / nullif(sum(mw), 0) AS gas_pct,
           100 * sum(mw) FILTER (WHERE fuel_id = 9) / nullif(sum(mw), 0) AS coal_pct,
           100 * sum(mw) FILTER (WHERE fuel_id IN (7, 10)) / nullif(sum(mw), 0) AS other_pct,
           100 * sum(mw) FILTER (WHERE fuel_id <= 5) / nullif(sum(mw), 0) AS clean_pct
    FROM labelled GROUP BY ALL)
SELECT grid_id, period, half_hours, round(COLUMNS('_twh|_pct') + sign(COLUMNS('_twh|_pct')) * 1e-9, 1) + 0e0 FROM exact
