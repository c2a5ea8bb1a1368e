-- uses: load_national_intensity, load_generation
SELECT grid_id, fact, lag(moment) OVER (PARTITION BY grid_id, fact ORDER BY moment) + INTERVAL 30 MINUTE AS gap_start,
       moment AS gap_end, date_diff('second', gap_start, gap_end) // 1800 AS missing
FROM (SELECT grid_id, 'national_intensity' AS fact, period_start_utc AS moment FROM load_national_intensity
      UNION SELECT grid_id, 'generation', period_start_utc FROM load_generation)
QUALIFY missing >= 1
