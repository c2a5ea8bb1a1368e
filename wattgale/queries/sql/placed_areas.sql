-- uses: projected_areas, ring_points
-- Every centre against every segment.
WITH pairs AS (
    SELECT code, feature_no, polygon_no, ring_no, region_id, x - easting AS px, y - northing AS py,
           next_x - x AS dx, next_y - y AS dy, next_y > northing AS ends_above
    FROM projected_areas, ring_points WHERE next_x IS NOT NULL),
rings AS (
    SELECT code, feature_no, polygon_no, ring_no, region_id,
           sqrt(min((px + t * dx) ** 2 + (py + t * dy) ** 2)) AS distance,
           count(*) FILTER (WHERE (py > 0) <> ends_above AND px - py * dx / nullif(dy, 0) > 0) % 2 = 1 AS encloses
    FROM (SELECT *, greatest(0, least(1, -(px * dx + py * dy) / nullif(dx * dx + dy * dy, 0))) AS t FROM pairs)
    GROUP BY ALL),
polygons AS (
    SELECT code, feature_no, region_id,
           if(min(ring_no) = 1 AND bool_and(encloses = (ring_no = 1)), 0, min(distance)) AS distance
    FROM rings GROUP BY code, feature_no, region_id, polygon_no)
SELECT code, arg_min(region_id, feature_no) AS region_id, min(distance) = 0 AS is_inside
FROM (SELECT * FROM polygons QUALIFY distance <= min(distance) OVER (PARTITION BY code) + 1e-6)
GROUP BY code
