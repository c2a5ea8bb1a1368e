from collections import Counter
from datetime import UTC, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from tests.support import parse_ts, day, make_df, collect_sorted
from wattgale.functions import numbers, projection, timekeys
from wattgale.functions.columns import literal
from wattgale.operators.quantiles import exact_quantile, exact_quantiles


def apply(spark, data_type, values, expression) -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.selectExpr(expression).collect()]


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            timekeys.parse_minute,
            {
                "2024-05-01T10:30Z": parse_ts("2024-05-01 10:30"),
                "2024-05-01T10:30:59+01:00": parse_ts("2024-05-01 10:30"),
                "2024-03-10T02:30": parse_ts("2024-03-10 02:30"),
            },
            [
                "2023-02-29T10:00",
                *(
                    "2024-05-01" + suffix
                    for suffix in (" 10:30", "T10:3", "T1:30Z", "", "T24:00")
                ),
            ],
        ),
        (
            timekeys.parse_second,
            {
                "2024-05-01T10:30:05": parse_ts("2024-05-01 10:30:05"),
                " 2024-05-01 10:30:00 ": parse_ts("2024-05-01 10:30"),
            },
            ["2024-05-01T10:30", "2024-05-01T10:30:00Z", "2024-13-01T10:30:00"],
        ),
        (
            timekeys.parse_day,
            {"2024-02-29": day("2024-02-29")},
            [
                "2023-02-29",
                "2024-5-1",
                "2024-05-1 ",
                "2024-05-01T00:00",
                " 2024-05-01",
                "2024",
            ],
        ),
    ],
)
def test_dates_and_timestamps_are_parsed_strictly(spark, parse, readable, unreadable):
    expected = readable | dict.fromkeys(
        [*unreadable, "17/03/2024 10:30", "n/a", "", None]
    )
    assert apply(spark, "STRING", expected, parse("value")) == list(expected.values())


def test_literals_round_trip_through_sql(spark):
    constants = ["it's a \\ {x}", 0.1 + 0.2, -1e-300, float("inf"), 7, True, None]
    constants += [day("2024-02-29"), [parse_ts("2024-03-10 02:30")]]
    assert (
        list(spark.range(1).selectExpr(*map(literal, constants)).first()) == constants
    )


@pytest.mark.parametrize("zone", ["Europe/London", "Australia/Adelaide"])
def test_local_keys_match_zoneinfo_across_dst_transitions(spark, zone):
    utc_times = [
        parse_ts("2024-01-01") + timedelta(minutes=30 * step)
        for step in range(366 * 48)
    ]
    keyed_df = timekeys.with_local_keys(
        make_df(spark, "period_start_utc TIMESTAMP_NTZ", [(ts,) for ts in utc_times]),
        zone,
    )
    local_times = [
        ts.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        for ts in utc_times
    ]
    expected = [
        (utc, local, int(f"{local:%Y%m%d}"), local.hour * 2 + local.minute // 30)
        for utc, local in zip(utc_times, local_times)
    ]
    assert collect_sorted(keyed_df) == expected
    assert {46, 48, 50} <= set(Counter(row[2] for row in expected).values())


def test_round_shortest_decimal_matches_python_decimal(spark):
    midpoints = np.arange(-20000, 20000) / 20
    values = np.concatenate(
        [midpoints, np.nextafter(midpoints, np.inf), np.nextafter(midpoints, -np.inf)]
    ).tolist()
    expected = [
        float(Decimal(repr(value)).quantize(Decimal("0.1"), ROUND_HALF_UP))
        for value in values
    ]
    assert (
        apply(spark, "DOUBLE", values, numbers.round_shortest_decimal("value", 1))
        == expected
    )


def test_rounding_treats_values_within_tolerance_of_midpoint_as_ties(spark):
    values = [
        0.25 - 1e-12,
        0.25 + 1e-12,
        -0.25 + 1e-12,
        0.35 - 1e-12,
        0.25 - 1e-7,
        0.25 + 1e-7,
        None,
    ]
    assert apply(spark, "DOUBLE", values, numbers.round_half_away("value", 1)) == [
        0.3,
        0.3,
        -0.3,
        0.4,
        0.2,
        0.3,
        None,
    ]
    assert apply(spark, "DOUBLE", values, numbers.round_half_even("value", 1)) == [
        0.2,
        0.2,
        -0.2,
        0.4,
        0.2,
        0.3,
        None,
    ]


def test_fits_decimal_checks_range_after_rounding(spark):
    values = [999.94, 999.95, -999.95, float("nan"), float("inf")]
    assert apply(spark, "DOUBLE", values, numbers.fits_decimal("value", 4, 1)) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_quantile_of_a_sorted_array(spark):
    actual = apply(
        spark,
        "ARRAY<DOUBLE>",
        [[1.0, 2.0, 3.0, 10.0], [7.0], []],
        numbers.sorted_quantile("value", 0.98),
    )
    assert actual == [pytest.approx(9.58), 7.0, None]


@pytest.mark.parametrize("q", [0, 0.5, 0.98, 1])
def test_exact_quantile_matches_numpy_per_group(spark, q):
    rng = np.random.default_rng(1)
    groups = [
        rng.gamma(4, 3, 20_000),
        rng.gamma(4, 3, 5_000).round(1),
        rng.normal(0, 1e-7, 500),
        np.array([-1e300, -5.0, 0.0, 1e300]),
        np.full(300, 21.3),
        np.array([4.2]),
    ]
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    df = make_df(spark, "grp INT, value DOUBLE", [*rows, (0, None)]).repartition(5)
    actual = collect_sorted(exact_quantile(df, ["grp"], "value", q, "cut"))
    assert [quantile for _, quantile in actual] == pytest.approx(
        [np.quantile(values, q) for values in groups], rel=1e-12, abs=0
    )


def test_exact_quantiles_handles_null_group_key_and_skewed_values(spark):
    rng = np.random.default_rng(2)
    qs = [0, 0.3, 0.5, 0.995, 1]
    groups = {
        None: rng.pareto(1.2, 9_000) * (rng.random(9_000) > 0.4),
        1: rng.normal(5, 1e-4, 500),
        2: [7.0],
    }
    df = make_df(
        spark,
        "grp INT, value DOUBLE",
        [(key, value) for key, values in groups.items() for value in values],
    )
    assert collect_sorted(
        exact_quantiles(df, ["grp"], "value", qs, "cut", n_groups=3)
    ) == [
        (key, q, pytest.approx(np.quantile(values, q), rel=1e-12))
        for key, values in groups.items()
        for q in qs
    ]


def test_projection_matches_the_published_worked_example(spark):
    lat_lon = (52 + 39 / 60 + 27.2531 / 3600, 1 + 43 / 60 + 4.5177 / 3600)
    [position] = collect_sorted(
        projection.transverse_mercator(
            make_df(spark, "grid_lat DOUBLE, grid_lon DOUBLE", [lat_lon])
        )
    )
    assert position == pytest.approx((651409.903, 313177.270), abs=0.002)
