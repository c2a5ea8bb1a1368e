-- uses: resolve_regions
SELECT region_id, issued::DATE AS day, count(*) AS warnings,
       count(*) FILTER (WHERE lower(type) = 'severe flood warning') AS severe, max(issued) AS last_issued
FROM flood_warnings JOIN resolve_regions USING (code)
WHERE lower(type) IN ('flood warning', 'severe flood warning') AND issued IS NOT NULL
GROUP BY ALL
