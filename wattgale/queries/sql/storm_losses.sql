-- uses: damaging_gusts
SELECT region_id, day, count(*) AS readings, max(gust_ms) AS max_gust, threshold,
       sum(properties * pow(gust_ms / threshold - 1, 3)) AS loss
FROM damaging_gusts JOIN grid_regions USING (region_id)
WHERE threshold > 0
GROUP BY ALL
HAVING loss > 0
