-- uses: ring_points
SELECT feature_no, polygon_no, ring_no, region_id, ring_no > 1 AS is_hole, count(*)::INT AS points,
       abs(sum(x * next_y - next_x * y)) / 2 AS area_m2, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x,
       max(y) AS max_y
FROM ring_points
GROUP BY ALL
