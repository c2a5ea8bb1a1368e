from itertools import pairwise

import numpy as np
import pytest

from tests import brute_force, feeds
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    published,
    collect_sorted,
)
from wattgale.operators import spatial
from wattgale.plans.hazards import Hazards
from wattgale.plans.region_map import publish_map
from wattgale.queries import hazards as queries
from wattgale.sources.publishing import ReleaseStore
from wattgale.sources.tables import Tables

KM = 1000.0


def make_square(west, south, side):
    corners = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    return [[(west + side * x) * KM, (south + side * y) * KM] for x, y in corners]


def make_rings_df(spark, features):
    return spatial.extract_boundary_rings(
        make_df(spark, "boundaries", features),
        make_df(spark, "grid_regions", feeds.REGIONS),
    )


def locate_points(spark, rings, points, **options):
    points_df = make_df(
        spark,
        "code INT, easting DOUBLE, northing DOUBLE",
        [(i, *point) for i, point in enumerate(points)],
    )
    located_df = spatial.locate_points(
        points_df, spatial.explode_ring_segments(rings), **options
    )
    return [
        row[1:] for row in collect_sorted(located_df, "code", "region_id", "is_inside")
    ]


@pytest.fixture(scope="module")
def islands(spark):
    """Return rings where region 3 lies inside a hole in region 2. Region 1 is to the east and is the first feature."""
    features = [
        (1, "A", [[make_square(120, 0, 100)]]),
        (2, "__B", [[make_square(0, 0, 100), make_square(20, 20, 40)]]),
        (3, "_C", [[make_square(35, 35, 5)]]),
    ]
    return make_rings_df(spark, features)


def test_invalid_rings_are_dropped_without_renumbering(spark):
    null_y_ring = [*make_square(0, 0, 1)[:4], [0.0, None]]
    missing_y_ring = [*make_square(0, 0, 1)[:4], [0.0]]
    polygons = [
        None,
        [
            make_square(0, 0, 3)[::-1],
            None,
            null_y_ring,
            missing_y_ring,
            make_square(0, 0, 1)[:3],
            make_square(1, 1, 1),
        ],
    ]
    rings_df = make_rings_df(
        spark, [(1, "_A", polygons), (2, "A_", polygons), (3, "a", polygons)]
    ).drop("xs", "ys")
    assert collect_sorted(rings_df) == [
        (1, 2, 1, 1, False, 5, 9e6, 0, 0, 3000, 3000),
        (1, 2, 6, 1, True, 5, 1e6, 1000, 1000, 2000, 2000),
    ]


def test_locates_interior_hole_exterior_and_equidistant_points(spark, islands):
    expected = {
        (10, 20): (2, True),
        (37, 37): (3, True),
        (22, 40): (2, False),
        (33, 37): (3, False),
        (100, 100): (2, True),
        (20, 30): (2, True),
        (109, 50): (2, False),
        (110, 50): (1, False),
        (9000, -3000): (1, False),
    }
    points = [(x * KM, y * KM) for x, y in expected]
    assert locate_points(spark, islands, [*points, (None, None)]) == [
        *expected.values(),
        (None, None),
    ]


@pytest.mark.parametrize("max_broadcast_segments", [spatial.MAX_BROADCAST_SEGMENTS, 0])
def test_indexed_search_matches_brute_force(spark, max_broadcast_segments):
    rng = np.random.default_rng(8)
    outlines = []
    for centre in (0, 170 + 20j, 60 + 400j):
        vertices = (
            centre
            + rng.uniform(30, 80, 150) * np.exp(2j * np.pi * np.arange(150) / 150)
        ) * KM
        outlines.append(np.append(vertices, vertices[0]))
    points = (
        rng.normal(80, 150, (600, 2)) * rng.choice([1, 1, 10], (600, 1)) * KM
    ).tolist()

    def distance_to_polygon(point, outline):
        if abs(np.angle((outline[1:] - point) / (outline[:-1] - point)).sum()) > np.pi:
            return 0
        return min(
            abs(a + np.clip(((point - a) / (b - a)).real, 0, 1) * (b - a) - point)
            for a, b in pairwise(outline)
        )

    distances = np.array(
        [
            [distance_to_polygon(complex(*point), outline) for outline in outlines]
            for point in points
        ]
    )
    features = [
        (i, "ABC"[i], [[[[p.real, p.imag] for p in outline]]])
        for i, outline in enumerate(outlines)
    ]
    actual = locate_points(
        spark,
        make_rings_df(spark, features),
        points,
        max_broadcast_segments=max_broadcast_segments,
    )
    assert actual == list(zip(distances.argmin(axis=1) + 1, distances.min(axis=1) == 0))


def test_missing_or_out_of_bounds_centre_returns_nulls(spark, islands):
    centres = [
        ("a", None, -2.0),
        ("b", 66.0, -2.0),
        ("c", float("nan"), 0.0),
        ("d", 52.0, 6.1),
    ]
    assigned_df = spatial.assign_regions(
        make_df(spark, "flood_areas", centres), islands
    ).drop("lat", "lon")
    assert collect_sorted(assigned_df) == [
        (code, None, None, None, None) for code in "abcd"
    ]


def test_sample_areas_match_reference_projection_and_brute_force_search(
    spark, data_dir
):
    actual = (
        queries.assign_regions(spark, data_dir)
        .filter("region_id IS NOT NULL")
        .toArrow()
        .sort_by("code")
    )
    assert_same_rows(
        actual.select(["code", "region_id", "is_inside"]),
        run_reference_sql("placed_areas", data_dir),
    )
    expected_coords = run_reference_sql("projected_areas", data_dir).sort_by("code")
    for axis in ("easting", "northing"):
        np.testing.assert_allclose(
            actual[axis], expected_coords[axis], rtol=0, atol=0.005
        )


def test_publish_map_drops_holes_and_small_islands(spark, islands, tmp_path):
    releases = ReleaseStore(spark, str(tmp_path))
    assert collect_sorted(
        publish_map(islands, releases).groupBy("region_id").count()
    ) == [(1, 5), (2, 5)]
    records = published(releases, "outlines")
    assert min(records, key=lambda record: record["region_id"]) == {
        "region_id": 1,
        "extent": {"min_x": 0, "min_y": 0, "max_x": 220 * KM, "max_y": 100 * KM},
        "rings": [[[120, 100], [220, 100], [220, 0], [120, 0], [120, 100]]],
    }


def test_sample_outline_simplification_matches_recursive_reference(spark, data_dir):
    vertices = []
    for ring in (
        Hazards(Tables(spark, data_dir))
        .rings.filter("NOT is_hole AND area_m2 >= 6e7")
        .collect()
    ):
        if (
            len(
                retained_indices := brute_force.simplify(
                    list(zip(ring.xs, ring.ys)), 1800
                )
            )
            >= 4
        ):
            key = (ring.feature_no, ring.polygon_no)
            vertices += [
                (*key, i + 1, ring.region_id, ring.xs[i], ring.ys[i])
                for i in retained_indices
            ]
    min_x = min(row[4] for row in vertices)
    max_y = max(row[5] for row in vertices)
    expected = [
        (*row, (row[4] - min_x) / 1000, (max_y - row[5]) / 1000)
        for row in sorted(vertices)
    ]
    assert collect_sorted(queries.generalise_boundaries(spark, data_dir)) == expected
