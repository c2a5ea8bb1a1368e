SELECT grid_id, region_id, period_start_utc, download_id,
       100 * (shares[1] + shares[2] + shares[3] + shares[4] + shares[5]) / greatest(1, 100 - shares[6]) AS clean_pct
FROM (SELECT *, try_strptime(regexp_extract(period_from, '^\d{4}-\d\d-\d\dT\d\d:\d\d'), '%Y-%m-%dT%H:%M')
             AS period_start_utc,
             [[item.perc FOR item IN generationmix IF item.fuel = wanted][1]
              FOR wanted IN ['wind', 'solar', 'hydro', 'biomass', 'nuclear', 'imports']] AS firsts,
             [if(isfinite(share), share, 0) FOR share IN firsts] AS shares
      FROM regional_feed)
WHERE period_start_utc IS NOT NULL AND region_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY grid_id, region_id
                           ORDER BY period_start_utc DESC, download_id DESC, clean_pct DESC) = 1
