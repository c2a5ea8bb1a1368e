WITH lists AS (
    SELECT file_id, kind,
           CASE kind WHEN 'gusts' THEN document -> '$[*]' WHEN 'flood_areas' THEN document -> '$.items[*]'
                     WHEN 'boundaries' THEN document -> '$.features[*]' END AS items
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM hazard_files)),
objects AS (
    SELECT *
    FROM (SELECT file_id, generate_subscripts(items, 1)::INT AS item_no, kind, unnest(items) AS item FROM lists)
    WHERE json_type(item) = 'OBJECT'),
sites AS (
    SELECT *, [try_cast(v::VARCHAR AS DOUBLE) FOR v IN json_extract(item, '$.daily.wind_gusts_10m_max[*]')] AS gusts
    FROM objects
    JOIN (SELECT region_id, row_number() OVER (ORDER BY region_id) AS n FROM grid_regions WHERE NOT is_aggregate)
        ON n = item_no
    WHERE kind = 'gusts'),
outlines AS (
    SELECT *, CASE item ->> '$.geometry.type' WHEN 'MultiPolygon' THEN item -> '$.geometry.coordinates'
                   WHEN 'Polygon' THEN json_array(item -> '$.geometry.coordinates') END AS shape
    FROM objects WHERE kind = 'boundaries')
SELECT file_id, item_no, kind, region_id, try_cast((item -> 'site_id')::VARCHAR AS BIGINT) AS site_id,
       NULL::VARCHAR AS name, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon, NULL::INT AS polygons,
       list_count(gusts) AS points, coalesce(list_sum(gusts), 0) AS total
FROM sites
UNION ALL BY NAME
SELECT file_id, item_no, kind, if(json_type(item, 'notation') = 'VARCHAR', item ->> 'notation', NULL) AS name,
       try_cast((item -> 'lat')::VARCHAR AS DOUBLE) AS lat, try_cast((item -> 'long')::VARCHAR AS DOUBLE) AS lon
FROM objects WHERE kind = 'flood_areas'
UNION ALL BY NAME
SELECT file_id, item_no, kind,
       if(json_type(item, '$.properties.Name') = 'VARCHAR', item ->> '$.properties.Name', NULL) AS name,
       coalesce(json_array_length(shape), 0)::INT AS polygons, coalesce(len(shape -> '$[*][*][*]'), 0) AS points,
       coalesce(list_sum([try_cast(v::VARCHAR AS DOUBLE)
                          FOR v IN json_extract(shape, '$[*][*][*][0]') || json_extract(shape, '$[*][*][*][1]')]),
                0) AS total
FROM outlines
