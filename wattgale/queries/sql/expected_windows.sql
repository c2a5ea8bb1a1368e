-- uses: all_grids
WITH steps(source, origin, step) AS (
    VALUES ('national', DATE '2018-05-11', INTERVAL 14 DAY), ('generation', DATE '2018-05-11', INTERVAL 14 DAY),
           ('regional', DATE '2018-05-11', INTERVAL 7 DAY), ('weather', DATE '2018-05-01', INTERVAL 1 MONTH),
           ('prices', DATE '2018-05-01', INTERVAL 1 MONTH), ('megawatts', DATE '2009-01-01', INTERVAL 1 MONTH)),
windows AS (
    SELECT source, start::DATE AS window_start, (start + step)::DATE AS window_end
    FROM (SELECT *, unnest(generate_series(origin, DATE '2026-09-18', step)) AS start FROM steps)
    UNION ALL SELECT 'capacity', DATE '2019-01-01', DATE '2026-09-18')
SELECT * FROM all_grids, windows
