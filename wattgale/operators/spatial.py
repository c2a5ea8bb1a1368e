"""Spatial operations on region boundaries: flattening, point-in-polygon lookup and simplification for maps."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from wattgale.functions.columns import named_aggregates, literal, with_columns
from wattgale.functions.kernels import simplify_ring
from wattgale.functions.numbers import finite
from wattgale.functions.projection import with_grid_coordinates

# Latitude and longitude bounds, in degrees, within which the projection is reliable.
_IS_PROJECTABLE = "lat BETWEEN 45 AND 65 AND lon BETWEEN -12 AND 6"

# Boundaries are indexed by horizontal strips, and by square cells from 4 km up to a size that spans the globe.
_STRIP_METRES = 1000
_CELL_METRES = [4000.0 * 4**level for level in range(7)]
_TIE_TOLERANCE_METRES = 1e-6

# The cell index has about 8 rows of 80 bytes per segment, so this keeps the broadcast under roughly 100 MB.
MAX_BROADCAST_SEGMENTS = 150_000


def extract_boundary_rings(boundaries: DataFrame, regions: DataFrame) -> DataFrame:
    """Return one row per valid ring, with its region, area, bounding box and coordinate arrays xs and ys.

    A feature's name, without leading underscores, is its region's tariff letter. Rings with fewer than four points or
    a missing coordinate are dropped without renumbering the rest.
    """
    features = with_columns(
        boundaries, tariff_letter="trim(LEADING '_' FROM name)"
    ).join(regions, "tariff_letter")
    polygons = features.selectExpr(
        "feature_no", "region_id", "posexplode(coordinates) AS (polygon_index, polygon)"
    )
    rings = polygons.selectExpr("*", "posexplode(polygon) AS (ring_index, ring)")
    has_finite_coords = f"forall(ring, point -> {finite('get(point, 0)')} AND {finite('get(point, 1)')})"
    shoelace_step = "(total, i) -> total + (ring[i - 1][0] * ring[i][1] - ring[i][0] * ring[i - 1][1])"
    return rings.where(f"size(ring) >= 4 AND {has_finite_coords}").selectExpr(
        "feature_no",
        "polygon_index + 1 AS polygon_no",
        "ring_index + 1 AS ring_no",
        "region_id",
        "ring_index > 0 AS is_hole",
        "size(ring) AS points",
        f"abs(aggregate(sequence(1, size(ring) - 1), 0D, {shoelace_step})) / 2 AS area_m2",
        "transform(ring, point -> point[0]) AS xs",
        "transform(ring, point -> point[1]) AS ys",
        "array_min(xs) AS min_x",
        "array_min(ys) AS min_y",
        "array_max(xs) AS max_x",
        "array_max(ys) AS max_y",
    )


def explode_ring_segments(rings: DataFrame) -> DataFrame:
    """Explode each ring into one row per line segment, from (x1, y1) to (x2, y2)."""
    endpoints = "slice(xs, 1, points - 1), slice(ys, 1, points - 1), slice(xs, 2, points), slice(ys, 2, points)"
    return rings.selectExpr(
        "feature_no",
        "polygon_no",
        "region_id",
        "is_hole",
        f"inline(arrays_zip({endpoints})) AS (x1, y1, x2, y2)",
    )


def _cell_index_range(start: str, end: str, cell_size: str | int) -> str:
    """Build a SQL expression that explodes the strip or cell indices between two coordinates, in either order."""
    return f"explode_outer(sequence(floor(({start}) / {cell_size}), floor(({end}) / {cell_size})))"


def _explode_cells(
    df: DataFrame, x_bounds: tuple[str, str], y_bounds: tuple[str, str]
) -> DataFrame:
    """Explode each row into one row per `cell` of its cell_size that its bounding box intersects.

    Rows with null bounds are kept, with a null cell.
    """
    cells = with_columns(
        with_columns(df, i=_cell_index_range(*x_bounds, "cell_size")),
        j=_cell_index_range(*y_bounds, "cell_size"),
    )
    return with_columns(cells, cell="if(i IS NULL, NULL, xxhash64(cell_size, i, j))")


def _explode_cells_within(points: DataFrame, radius_m: str) -> DataFrame:
    return _explode_cells(
        points,
        *(
            (f"{axis} - {radius_m}", f"{axis} + {radius_m}")
            for axis in ("easting", "northing")
        ),
    )


def _with_containing_region(
    points: DataFrame, segments: DataFrame, join_hint: str
) -> DataFrame:
    """Add inside_region by ray casting: count the segments in the point's strip that an eastward ray crosses."""
    strips = with_columns(
        segments, strip=_cell_index_range("y1", "y2", _STRIP_METRES)
    ).hint(join_hint)
    cross_product = "((x2 - x1) * (northing - y1) - (y2 - y1) * (easting - x1))"
    crosses = f"(y1 > northing) <> (y2 > northing) AND {cross_product} * (y2 - y1) > 0"
    touches = f"{cross_product} = 0 AND (easting - x1) * (easting - x2) + (northing - y1) * (northing - y2) <= 0"
    intersections = points.join(
        strips,
        expr(f"strip = floor(northing / {_STRIP_METRES}) AND ({crosses} OR {touches})"),
        "left",
    )
    polygons = intersections.groupBy(
        *points.columns, "feature_no", "polygon_no", "region_id"
    ).agg(
        *named_aggregates(
            holds=f"bool_or({touches}) OR count_if(NOT is_hole) % 2 = 1 AND count_if(is_hole) % 2 = 0"
        )
    )
    return polygons.groupBy(*points.columns).agg(
        *named_aggregates(
            inside_region="min_by(region_id, feature_no) FILTER (WHERE holds)"
        )
    )


def _with_nearest_region(
    points: DataFrame, segments: DataFrame, join_hint: str
) -> DataFrame:
    """Add nearest_region to the points that have no inside_region.

    One vertex from each neighbouring cell, at every cell size, gives an upper bound (`reach`) on the distance to the
    nearest boundary. Only segments in cells within that radius need to be measured, and the result is still exact.
    """
    segments_by_size = with_columns(
        segments, cell_size=f"explode({literal(_CELL_METRES)})"
    )
    cell_index = _explode_cells(
        segments_by_size, ("x1", "x2"), ("y1", "y2")
    ).selectExpr(
        "cell", "feature_no", "region_id", "x1", "y1", "x2 - x1 AS dx", "y2 - y1 AS dy"
    )
    vertices = cell_index.groupBy("cell").agg(
        *named_aggregates(x="min(x1)", y="min_by(y1, x1)")
    )

    points_by_size = with_columns(
        points,
        cell_size=f"explode_outer(if(inside_region IS NULL, {literal(_CELL_METRES)}, NULL))",
    )
    neighbours = _explode_cells_within(points_by_size, "cell_size").join(
        vertices.hint(join_hint), "cell", "left"
    )
    with_radius = neighbours.groupBy(*points.columns).agg(
        *named_aggregates(reach="min(hypot(easting - x, northing - y)) + 1")
    )

    size_cases = " ".join(
        f"WHEN reach <= {4 * size_m} THEN {literal(size_m)}" for size_m in _CELL_METRES
    )
    search_cells = _explode_cells_within(
        with_columns(with_radius, cell_size=f"CASE {size_cases} END"), "reach"
    )
    segment_fraction = "least(greatest(try_divide((easting - x1) * dx + (northing - y1) * dy, dx * dx + dy * dy), 0), 1)"
    candidates = with_columns(
        search_cells.join(cell_index.hint(join_hint), "cell", "left"),
        along=segment_fraction,
    )
    distances = candidates.groupBy(*points.columns, "feature_no", "region_id").agg(
        *named_aggregates(
            distance="sqrt(min(pow(x1 + along * dx - easting, 2) + pow(y1 + along * dy - northing, 2)))"
        )
    )
    with_min_distance = with_columns(
        distances,
        least=f"min(distance) OVER (PARTITION BY {', '.join(points.columns)})",
    )
    return with_min_distance.groupBy(*points.columns).agg(
        *named_aggregates(
            nearest_region=f"min_by(region_id, feature_no) FILTER (WHERE distance <= least + {_TIE_TOLERANCE_METRES})"
        )
    )


def locate_points(
    points: DataFrame,
    segments: DataFrame,
    key: str = "code",
    max_broadcast_segments: int = MAX_BROADCAST_SEGMENTS,
) -> DataFrame:
    """Add region_id and is_inside to points with a unique `key`, an easting and a northing.

    Each point is assigned to the region that contains it, falling back to the nearest; ties go to the smallest
    feature_no. Every step is an equi-join to an index of `segments` (from `explode_ring_segments`). If the index is
    small enough to broadcast, the points are shuffled once; otherwise the same joins run as sort-merge joins.
    """
    join_hint = "broadcast" if segments.count() <= max_broadcast_segments else "merge"
    with_containment = _with_containing_region(
        points.repartition(key), segments, join_hint
    )
    return _with_nearest_region(with_containment, segments, join_hint).selectExpr(
        *points.columns,
        "coalesce(inside_region, nearest_region) AS region_id",
        "if(region_id IS NULL, NULL, inside_region IS NOT NULL) AS is_inside",
    )


def assign_regions(areas: DataFrame, rings: DataFrame) -> DataFrame:
    """Project each flood area's centre and look up its region. A missing or out-of-bounds centre gives nulls."""
    coord_exprs = {
        axis: f"if({_IS_PROJECTABLE}, {axis}, NULL)" for axis in ("easting", "northing")
    }
    return locate_points(
        with_columns(with_grid_coordinates(areas), **coord_exprs),
        explode_ring_segments(rings),
    )


def simplify_outlines(
    rings: DataFrame, min_area_m2: float = 60e6, tolerance_m: float = 1800
) -> DataFrame:
    """Simplify outer rings of at least `min_area_m2` and return the retained points with their original point_no.

    Rings reduced to fewer than four points are dropped.
    """

    @pandas_udf("array<int>")
    def simplify_ring_udf(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series(
            [simplify_ring(x, y, tolerance_m).tolist() for x, y in zip(xs, ys)]
        )

    outer_rings = rings.where(f"NOT is_hole AND area_m2 >= {min_area_m2}").withColumn(
        "kept", simplify_ring_udf("xs", "ys")
    )
    points_expr = "transform(kept, i -> struct(i + 1 AS point_no, region_id, xs[i] AS x, ys[i] AS y))"
    return outer_rings.selectExpr(
        "feature_no", "polygon_no", f"inline(if(size(kept) >= 4, {points_expr}, NULL))"
    )


def _with_extent(outlines: DataFrame) -> DataFrame:
    extent = outlines.selectExpr(
        "struct(min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y)"
    )
    return outlines.withColumn("extent", extent.scalar())


def with_map_position(outlines: DataFrame) -> DataFrame:
    """Add map_x and map_y: offsets in kilometres right and down from the top-left corner of the overall extent."""
    return _with_extent(outlines).selectExpr(
        *outlines.columns,
        "(x - extent.min_x) / 1000 AS map_x",
        "(extent.max_y - y) / 1000 AS map_y",
    )


def build_map_records(map_points: DataFrame) -> DataFrame:
    """Build one record per region, with its rings as arrays of map coordinates and the full map `extent` in metres."""
    ring_expr = (
        "sort_array(collect_list(struct(point_no, array(map_x, map_y) AS point))).point"
    )
    rings = (
        _with_extent(map_points)
        .groupBy("region_id", "extent", "feature_no", "polygon_no")
        .agg(*named_aggregates(ring=ring_expr))
    )
    return rings.groupBy("region_id", "extent").agg(
        *named_aggregates(
            rings="sort_array(collect_list(struct(feature_no, polygon_no, ring))).ring"
        )
    )
