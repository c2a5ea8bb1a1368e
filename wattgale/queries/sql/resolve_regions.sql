-- uses: placed_areas
WITH teams AS (
    SELECT left(code, 3) AS prefix, region_id FROM placed_areas GROUP BY prefix, region_id
    QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY count(*) DESC, region_id) = 1)
SELECT w.code, coalesce(a.region_id, t.region_id) AS region_id, if(a.code IS NULL, 'prefix', 'code') AS matched_by,
       count(*) AS messages
FROM flood_warnings w LEFT JOIN placed_areas a ON a.code = w.code LEFT JOIN teams t ON t.prefix = left(w.code, 3)
WHERE coalesce(a.region_id, t.region_id) IS NOT NULL
GROUP BY ALL
