-- uses: warehouse_summary, annual_mix, target_pace, capacity_gw, region_summary, region_profile, wind_bands
-- uses: blocking_checks, warning_checks
SELECT dataset, grid_id, count(*) AS records,
       sum(len(list_filter(json_type(record, '$.*'), lambda kind: kind = 'NULL')))::BIGINT AS null_values
FROM (SELECT 'summary' AS dataset, grid_id, to_json(t) AS record FROM warehouse_summary t
      UNION ALL SELECT 'annual', grid_id, to_json(t) FROM annual_mix t
      UNION ALL SELECT 'on_track', grid_id, to_json(t) FROM target_pace t
      UNION ALL SELECT 'capacity', grid_id, to_json(t) FROM capacity_gw t
      UNION ALL SELECT 'region_summary', grid_id, to_json(t) FROM region_summary t
      UNION ALL SELECT 'region_profile', grid_id, to_json(t) FROM region_profile t
      UNION ALL SELECT 'region_wind', grid_id, to_json(t) FROM wind_bands t
      UNION ALL SELECT 'data_checks', grid_id, to_json(t) FROM blocking_checks t
      UNION ALL SELECT 'data_checks', grid_id, to_json(t) FROM warning_checks t)
GROUP BY ALL
