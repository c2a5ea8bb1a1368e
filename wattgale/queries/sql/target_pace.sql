-- uses: load_generation, annual_mix
WITH latest AS (SELECT grid_id, max(period_start_utc) AS last_period_utc FROM load_generation GROUP BY ALL),
trend AS (
    SELECT grid_id, min(year) AS trend_from_year, max(year) AS trend_to_year,
           CASE WHEN count(*) > 1 THEN round(regr_slope(clean_pct, year), 12) END AS slope
    FROM (SELECT *, try_cast(period AS INT) AS year FROM annual_mix) JOIN latest USING (grid_id)
    WHERE year BETWEEN year(last_period_utc) - 7 AND year(last_period_utc) - 1 AND clean_pct IS NOT NULL
    GROUP BY grid_id),
exact AS (
    SELECT latest.*, 95::DOUBLE AS target_pct, l.clean_pct AS clean_l12m, p.clean_pct AS clean_p12m,
           l.gas_pct AS gas_l12m,
           b.clean_pct AS clean_base, trend_from_year, trend_to_year, slope,
           (DATE '2030-07-01' - (last_period_utc::DATE - 183)) / 365.25 AS span,
           (95 - clean_l12m) / nullif(span, 0) AS needed,
           needed / nullif(slope, 0) AS ratio, clean_l12m + slope * span AS projected
    FROM latest
    LEFT JOIN trend ON trend.grid_id = latest.grid_id
    LEFT JOIN annual_mix l ON l.grid_id = latest.grid_id AND l.period = 'L12M'
    LEFT JOIN annual_mix p ON p.grid_id = latest.grid_id AND p.period = 'P12M'
    LEFT JOIN annual_mix b ON b.grid_id = latest.grid_id AND b.period = '2009')
SELECT * EXCLUDE (slope, span, needed, ratio, projected),
       round(slope + sign(slope) * 1e-9, 2) AS recent_pace, round(needed + sign(needed) * 1e-9, 2) AS needed_pace,
       round(ratio + sign(ratio) * 1e-9, 1) AS pace_ratio, round(span + sign(span) * 1e-9, 2) AS years_left,
       round(projected + sign(projected) * 1e-9, 1) AS projected_pct
FROM exact
