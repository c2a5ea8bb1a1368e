-- uses: capacity_status, region_league, wind_bands, band_spread
WITH largest AS (
    SELECT grid_id, technology, shortfall_gw FROM capacity_status
    QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY shortfall_gw DESC,
        list_position(['Offshore wind', 'Onshore wind', 'Solar', 'Batteries'], technology)) = 1),
north AS (
    SELECT grid_id, region_id AS north_region_id, clean_pct AS north_clean_pct
    FROM region_league JOIN grid_regions USING (region_id) WHERE country = 'Norvale'
    QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY clean_pct DESC, region_id DESC) = 1),
worst AS (
    SELECT grid_id, region_id AS worst_region_id, clean_pct AS worst_clean_pct FROM region_league
    QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY clean_pct, region_id) = 1),
whole AS (SELECT min(region_id) AS region_id FROM grid_regions WHERE is_aggregate AND country = 'ALL')
SELECT grid_id, technology, shortfall_gw,
       shortfall_gw::DECIMAL(18, 1) > (
           SELECT coalesce(sum(s.shortfall_gw::DECIMAL(18, 1)), 0) FROM capacity_status s
           WHERE s.grid_id = l.grid_id AND s.technology <> l.technology AND s.shortfall_gw > 0) AS exceeds_others,
       north_region_id, north_clean_pct, worst_region_id, worst_clean_pct,
       grid_id IN (SELECT grid_id FROM wind_bands JOIN whole USING (region_id)
                   WHERE band = 'Calm' AND gas_pct >= 10) AS calm_gas_high,
       grid_id IN (SELECT grid_id FROM band_spread JOIN whole USING (region_id) WHERE calm_premium >= 1) AS calm_dearer
FROM largest l LEFT JOIN north USING (grid_id) LEFT JOIN worst USING (grid_id)
