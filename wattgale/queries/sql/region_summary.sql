-- uses: region_intensity_rank, load_regional_mix, reporting_periods
WITH means AS (
    SELECT grid_id, period, region_id,
           avg(share_pct) FILTER (WHERE fuel_id = 1) AS wind_pct,
           avg(share_pct) FILTER (WHERE fuel_id = 2) AS solar_pct,
           avg(share_pct) FILTER (WHERE fuel_id = 3) AS hydro_pct,
           avg(share_pct) FILTER (WHERE fuel_id = 4) AS biomass_pct,
           avg(share_pct) FILTER (WHERE fuel_id = 5) AS nuclear_pct,
           avg(share_pct) FILTER (WHERE fuel_id = 6) AS imports_pct,
           avg(share_pct) FILTER (WHERE fuel_id = 7) AS other_pct, avg(share_pct) FILTER (WHERE fuel_id = 8) AS gas_pct,
           avg(share_pct) FILTER (WHERE fuel_id = 9) AS coal_pct,
           100 * (wind_pct + solar_pct + hydro_pct + biomass_pct + nuclear_pct) / nullif(100 - imports_pct, 0)
               AS clean_pct
    FROM load_regional_mix JOIN reporting_periods USING (grid_id)
    WHERE date_key BETWEEN from_key AND to_key GROUP BY grid_id, period, region_id)
SELECT grid_id, period, region_id, region_name, country, r.is_aggregate, periods, avg_intensity, low_share,
       greenest_rank,
       round(COLUMNS('_pct') + sign(COLUMNS('_pct')) * 1e-9, 1)
FROM region_intensity_rank r JOIN grid_regions USING (region_id) LEFT JOIN means USING (grid_id, period, region_id)
