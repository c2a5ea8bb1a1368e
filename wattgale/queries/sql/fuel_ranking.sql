-- uses: annual_mix
SELECT grid_id, period, fuel_group, share_pct,
       (row_number() OVER (PARTITION BY grid_id, period ORDER BY share_pct DESC NULLS LAST, listed))::INT AS position,
       coalesce(share_pct < 0.5, true) AS is_minor
FROM (SELECT grid_id, period, unnest(range(7)) AS listed,
             unnest(['wind', 'gas', 'nuclear', 'other_clean', 'solar', 'coal', 'other']) AS fuel_group,
             unnest([wind_pct, gas_pct, nuclear_pct, other_clean_pct, solar_pct, coal_pct, other_pct]) AS share_pct
      FROM annual_mix)
