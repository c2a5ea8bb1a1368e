-- uses: load_gusts
SELECT region_id, low + (position - floor(position)) * (high - low) AS threshold
FROM (SELECT region_id, list(gust_ms ORDER BY gust_ms) AS gusts, (count(*) - 1) * 0.98::DOUBLE AS position,
             gusts[floor(position)::BIGINT + 1] AS low, gusts[ceil(position)::BIGINT + 1] AS high
      FROM load_gusts GROUP BY region_id)
