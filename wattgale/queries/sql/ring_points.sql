SELECT feature_no, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no, region_id, point[1] AS x, point[2] AS y,
       lead(point[1]) OVER along AS next_x, lead(point[2]) OVER along AS next_y
FROM boundaries JOIN grid_regions ON tariff_letter = ltrim(name, '_'),
     unnest(coordinates) WITH ORDINALITY AS polygons(polygon, polygon_no),
     unnest(polygon) WITH ORDINALITY AS rings(ring, ring_no),
     unnest(ring) WITH ORDINALITY AS points(point, point_no)
WINDOW whole AS (PARTITION BY feature_no, polygon_no, ring_no), along AS (whole ORDER BY point_no)
QUALIFY count(*) OVER whole >= 4 AND bool_and(coalesce(isfinite(x) AND isfinite(y), false)) OVER whole
