-- Latitude by fixed-point iteration and the projection by Redfearn's series.
WITH centred AS (
    SELECT code, 6378137 / sqrt(1 - 0.00669437999014 * sin(radians(lat)) ** 2) AS nu,
           nu * cos(radians(lat)) * cos(radians(lon)) AS x, nu * cos(radians(lat)) * sin(radians(lon)) AS y,
           nu * (1 - 0.00669437999014) * sin(radians(lat)) AS z, radians(1 / 3600) AS arcsecond
    FROM flood_areas WHERE isfinite(lat + lon) AND lat BETWEEN 45 AND 65 AND lon BETWEEN -12 AND 6),
shifted AS (
    SELECT code, -446.448 + 1.000020489 * x + (0.842 * y - 0.247 * z) * arcsecond AS x2,
           125.157 + 1.000020489 * y + (0.150 * z - 0.842 * x) * arcsecond AS y2,
           -542.060 + 1.000020489 * z + (0.247 * x - 0.150 * y) * arcsecond AS z2,
           6377563.396::DOUBLE AS a, 6356256.909::DOUBLE AS b, 1 - b * b / (a * a) AS e2, (a - b) / (a + b) AS n
    FROM centred),
geodetic AS (
    SELECT *, atan2(y2, x2) + radians(2) AS l,
           list_reduce([0e0, 0e0, 0e0, 0e0, 0e0, 0e0, 0e0, 0e0], lambda guess, unused:
               atan2(z2 + e2 * a / sqrt(1 - e2 * sin(guess) ** 2) * sin(guess), sqrt(x2 * x2 + y2 * y2))) AS p
    FROM shifted),
terms AS (
    SELECT code, l, sin(p) AS s, cos(p) AS c, tan(p) ** 2 AS t, 0.9996012717 * a / sqrt(1 - e2 * s * s) AS nu,
           e2 * c * c / (1 - e2) AS h, p - radians(49) AS below, p + radians(49) AS above,
           0.9996012717 * b * ((1 + n + 1.25 * n ** 2 + 1.25 * n ** 3) * below
               - (3 * n + 3 * n ** 2 + 21 / 8 * n ** 3) * sin(below) * cos(above)
               + 15 / 8 * (n ** 2 + n ** 3) * sin(2 * below) * cos(2 * above)
               - 35 / 24 * n ** 3 * sin(3 * below) * cos(3 * above)) AS arc
    FROM geodetic)
SELECT code,
       400000 + nu * (c * l + (c * l) ** 3 / 6 * (1 + h - t)
                      + (c * l) ** 5 / 120 * (5 - 18 * t + t * t + 14 * h - 58 * t * h)) AS easting,
       -100000 + arc + nu * s * l * (c * l / 2 + (c * l) ** 3 / 24 * (5 - t + 9 * h)
                                     + (c * l) ** 5 / 720 * (61 - 58 * t + t * t)) AS northing
FROM terms
