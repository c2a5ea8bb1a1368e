SELECT d.download_id, d.grid_id, region_id, intensity, generationmix,
       try_strptime(regexp_extract(period_from, '^\d{4}-\d\d-\d\dT\d\d:\d\d'), '%Y-%m-%dT%H:%M') AS period_start_utc
FROM regional_feed JOIN downloads d USING (download_id)
WHERE source = 'regional' AND region_id IS NOT NULL AND intensity.forecast BETWEEN 0 AND 1000
  AND period_start_utc >= window_start AND period_start_utc < window_end
