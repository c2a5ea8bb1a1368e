"""Project WGS84 latitude and longitude to British National Grid metres (EPSG:27700) using column expressions."""

import math

from pyspark.sql import DataFrame

from wattgale.functions.columns import literal

# Semi-major and semi-minor axes in metres.
_WGS84 = (6378137.0, 6356752.314245)
_AIRY_1830 = (6377563.396, 6356256.909)

# Position-vector Helmert transformation from WGS84 to OSGB36, in metres, arcseconds and parts per million.
_TRANSLATION = (-446.448, 125.157, -542.060)
_ROTATION = (-0.150, -0.247, -0.842)
_SCALE_PPM = 20.489

# Grid parameters: true origin (latitude, longitude), central meridian scale factor, and false easting and northing.
_ORIGIN = (49.0, -2.0)
_GRID_SCALE = 0.9996012717
_FALSE_ORIGIN = (400000.0, -100000.0)


def _eccentricity_squared(axes: tuple[float, float]) -> float:
    return 1 - (axes[1] / axes[0]) ** 2


def _shift_datum(points_df: DataFrame) -> DataFrame:
    """Add grid_lat and grid_lon in OSGB36 degrees, converting to geocentric coordinates and back (Bowring's formula)."""
    e2 = literal(_eccentricity_squared(_WGS84))
    tx, ty, tz = map(literal, _TRANSLATION)
    rx, ry, rz = (literal(math.radians(arcseconds / 3600)) for arcseconds in _ROTATION)
    scale = literal(1 + _SCALE_PPM / 1e6)
    major, minor = _AIRY_1830
    focal_distance_sq = major**2 - minor**2
    geocentric_df = points_df.selectExpr(
        "*",
        f"{literal(_WGS84[0])} / sqrt(1 - {e2} * pow(sin(radians(lat)), 2)) AS radius",
        "radius * cos(radians(lat)) * cos(radians(lon)) AS x",
        "radius * cos(radians(lat)) * sin(radians(lon)) AS y",
        f"radius * (1 - {e2}) * sin(radians(lat)) AS z",
    )
    shifted_df = geocentric_df.selectExpr(
        *points_df.columns,
        f"{tx} + {scale} * x - {rz} * y + {ry} * z AS new_x",
        f"{ty} + {rz} * x + {scale} * y - {rx} * z AS new_y",
        f"{tz} - {ry} * x + {rx} * y + {scale} * z AS new_z",
        "hypot(new_x, new_y) AS from_axis",
        f"atan2(new_z * {literal(major / minor)}, from_axis) AS reduced",
    )
    return shifted_df.selectExpr(
        *points_df.columns,
        f"""degrees(atan2(new_z + {literal(focal_distance_sq / minor)} * pow(sin(reduced), 3),
                          from_axis - {literal(focal_distance_sq / major)} * pow(cos(reduced), 3))) AS grid_lat""",
        "degrees(atan2(new_y, new_x)) AS grid_lon",
    )


def transverse_mercator(points_df: DataFrame) -> DataFrame:
    """Replace grid_lat and grid_lon (OSGB36 degrees) with easting and northing, using Krueger's series."""
    major, minor = _AIRY_1830
    n = (major - minor) / (major + minor)
    e = math.sqrt(_eccentricity_squared(_AIRY_1830))
    radius = _GRID_SCALE * major / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    terms = {
        2: n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16,
        4: 13 * n**2 / 48 - 3 * n**3 / 5,
        6: 61 * n**3 / 240,
    }

    origin_sine = math.sin(math.radians(_ORIGIN[0]))
    origin_xi = math.atan(
        math.sinh(math.atanh(origin_sine) - e * math.atanh(e * origin_sine))
    )
    equator_northing = _FALSE_ORIGIN[1] - radius * (
        origin_xi + sum(term * math.sin(k * origin_xi) for k, term in terms.items())
    )

    conformal_df = points_df.selectExpr(
        "*",
        "sin(radians(grid_lat)) AS sine",
        f"radians(grid_lon - {literal(_ORIGIN[1])}) AS from_meridian",
        f"sinh(atanh(sine) - {literal(e)} * atanh({literal(e)} * sine)) AS tangent",
        "atan2(tangent, cos(from_meridian)) AS xi",
        "atanh(sin(from_meridian) / hypot(1, tangent)) AS eta",
    )
    easting_series = " + ".join(
        f"{literal(term)} * cos({k} * xi) * sinh({k} * eta)"
        for k, term in terms.items()
    )
    northing_series = " + ".join(
        f"{literal(term)} * sin({k} * xi) * cosh({k} * eta)"
        for k, term in terms.items()
    )
    return conformal_df.selectExpr(
        *(
            column
            for column in points_df.columns
            if column not in ("grid_lat", "grid_lon")
        ),
        f"{literal(_FALSE_ORIGIN[0])} + {literal(radius)} * (eta + {easting_series}) AS easting",
        f"{literal(equator_northing)} + {literal(radius)} * (xi + {northing_series}) AS northing",
    )


def with_grid_coordinates(points_df: DataFrame) -> DataFrame:
    """Add easting and northing columns computed from lat and lon in WGS84 degrees."""
    return transverse_mercator(_shift_datum(points_df))
