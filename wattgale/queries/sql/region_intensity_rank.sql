-- uses: load_regional_intensity, reporting_periods
SELECT grid_id, period, region_id, is_aggregate, count(*) AS periods, round(avg(intensity) + 1e-9, 1) AS avg_intensity,
       round(count(*) FILTER (WHERE intensity_index IN ('very low', 'low')) / count(*) + 1e-9, 4) AS low_share,
       (rank() OVER (PARTITION BY grid_id, period, is_aggregate ORDER BY sum(intensity) / count(*)))::INT
           AS greenest_rank
FROM load_regional_intensity JOIN reporting_periods USING (grid_id) JOIN grid_regions USING (region_id)
WHERE date_key BETWEEN from_key AND to_key
GROUP BY grid_id, period, region_id, is_aggregate
