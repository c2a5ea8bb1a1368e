from decimal import Decimal

import pytest

from tests import feeds
from tests.feeds import download_row, regional_row
from tests.support import parse_ts, make_df, collect_sorted
from wattgale.domain import FACTS, FUEL_IDS, FUELS
from wattgale.operators import capacity, insights, progress
from wattgale.operators import regional as regional_marts
from wattgale.operators.progress import FUEL_GROUPS
from wattgale.plans.marts import Marts

ANNUAL_MIX_SCHEMA = "grid_id BIGINT, period STRING, " + ", ".join(
    f"{name}_pct DOUBLE" for name in ("clean", *FUEL_GROUPS)
)
LATEST_PERIOD_SCHEMA = "grid_id BIGINT, last_period_utc TIMESTAMP_NTZ"
CAPACITY_SCHEMA = "grid_id BIGINT, technology STRING, basis STRING, year INT, gw DOUBLE"
BANDS_SCHEMA = "grid_id BIGINT, region_id BIGINT, band STRING, half_hours BIGINT, gas_pct DOUBLE, price DOUBLE"


def make_annual_mix_df(spark, *grid_shares: dict):
    """Build an annual mix DataFrame from one {period: clean share} dict per grid. Wind is the only fuel populated."""
    rows = [
        {
            "grid_id": grid_id,
            "period": str(period),
            "clean_pct": share,
            "wind_pct": share,
        }
        for grid_id, shares in enumerate(grid_shares, start=1)
        for period, share in shares.items()
    ]
    return make_df(spark, ANNUAL_MIX_SCHEMA, rows)


def make_capacity_df(spark, *technologies: tuple):
    """Build a capacity DataFrame from (grid, technology, outlook, target) tuples, each with actuals of 9.5 and 15.8 GW."""
    rows = [
        (grid_id, technology, *row)
        for grid_id, technology, outlook, target in technologies
        for row in (
            ("actual", 2019, 9.5),
            ("actual", 2025, 15.8),
            ("outlook", 2030, outlook),
            ("target", 2030, target),
        )
        if row[2] is not None
    ]
    return make_df(spark, CAPACITY_SCHEMA, rows)


def test_annual_mix_periods_and_missing_fuels(spark):
    readings = [
        ("2024-02-29 12:00", "imports", 500),
        ("2023-02-28 12:30", "wind", 300),
        ("2023-02-28 12:30", "gas", 200),
        ("2023-02-28 12:30", "storage", -100),
        ("2023-02-28 12:00", "coal", 400),
        ("2022-02-28 12:00", "gas", 0),
    ]
    rows = [
        (1, parse_ts(ts), FUEL_IDS[fuel], int(f"{parse_ts(ts):%Y%m%d}"), 0, Decimal(mw))
        for ts, fuel, mw in readings
    ]
    generation_df = make_df(spark, FACTS["generation"].schema, rows)
    mix_df = progress.annual_mix(generation_df, progress.latest_periods(generation_df))
    assert collect_sorted(
        mix_df, "period", "half_hours", "clean_pct", "gas_pct", "coal_pct", "other_pct"
    ) == [
        ("2022", 1, None, None, None, None),
        ("2023", 2, 37.5, 25.0, 50.0, -12.5),
        ("L12M", 1, 75.0, 50.0, None, -25.0),
        ("P12M", 1, None, None, 100.0, None),
    ]


def test_target_pace_and_glide_path(spark):
    rising_shares = dict(
        zip(range(2018, 2027), [10.0, 53.8, 59.4, 54.6, 56.1, 61.1, 66.5, 66.0, 99.0])
    ) | {"L12M": 68.7}
    mix_df = make_annual_mix_df(
        spark,
        rising_shares,
        {2025: 60.0, "L12M": 68.7},
        {2023: 50.1, 2024: 60.7, 2025: 50.1, "L12M": 68.7},
    )
    latest_df = make_df(
        spark,
        LATEST_PERIOD_SCHEMA,
        [(grid_id, parse_ts("2026-11-04 23:30")) for grid_id in (1, 2, 3, 4)],
    )
    pace_df = progress.target_pace(mix_df, latest_df)
    assert collect_sorted(
        pace_df,
        "grid_id",
        "recent_pace",
        "needed_pace",
        "pace_ratio",
        "years_left",
        "projected_pct",
    ) == [
        (1, 2.05, 6.33, 3.1, 4.16, 77.2),
        (2, None, 6.33, None, 4.16, None),
        (3, 0.0, 6.33, None, 4.16, 68.7),
        (4, None, None, None, 4.16, None),
    ]
    glide_path_df = progress.build_glide_path(pace_df)
    assert collect_sorted(glide_path_df.filter("grid_id = 1"), "year") == [
        (2027,),
        (2028,),
        (2029,),
        (2030,),
    ]
    target_year_rows = collect_sorted(
        glide_path_df.filter("year = 2030 AND grid_id < 3"),
        "grid_id",
        "needed_pct",
        "on_pace_pct",
    )
    assert target_year_rows == [
        pytest.approx((1, 95, 77.2)),
        (2, pytest.approx(95), None),
    ]


def test_latest_year_is_always_treated_as_partial(spark):
    mix_df = make_annual_mix_df(
        spark,
        {2024: 40.0, 2025: None, 2027: 40.0, 2028: 70.0, "L12M": 71.0},
        {2032: 90.0},
    )
    latest_df = make_df(
        spark,
        LATEST_PERIOD_SCHEMA,
        [(1, parse_ts("2028-12-31 23:30")), (2, parse_ts("2032-06-01"))],
    )
    assert collect_sorted(
        progress.build_share_timeline(mix_df, latest_df), "year", "kind", "clean_pct"
    ) == [
        (2024, "full", 40.0),
        (2025, "full", None),
        (2026, "ahead", None),
        (2027, "full", 40.0),
        (2028, "current", 71.0),
        (2029, "ahead", None),
        (2030, "target", 95.0),
    ]
    assert collect_sorted(progress.summarize_fuel_transition(mix_df, latest_df)) == [
        (1, "wind", 2024, 40.0, 2024, 40.0, 2027, 40.0)
    ]


def test_fuel_ranking_keeps_declared_order_for_tied_or_null_shares(spark):
    shares = {
        "grid_id": 1,
        "period": "2024",
        "solar_pct": 0.5,
        "gas_pct": 0.5,
        "other_pct": -1.0,
        "coal_pct": 100.0,
    }
    ranking = collect_sorted(
        progress.rank_fuel_groups(make_df(spark, ANNUAL_MIX_SCHEMA, [shares])),
        "position",
        "fuel_group",
        "is_minor",
    )
    assert [name for _, name, _ in ranking] == [
        "coal",
        "gas",
        "solar",
        "other",
        "wind",
        "nuclear",
        "other_clean",
    ]
    assert [is_minor for _, _, is_minor in ranking] == [False] * 3 + [True] * 4


def test_reporting_periods_handle_leap_day_and_local_midnight(spark):
    latest_rows = [(1, parse_ts("2020-02-29 10:00")), (2, parse_ts("2018-06-30 23:30"))]
    periods_df = regional_marts.reporting_periods(
        make_df(spark, "grid_id BIGINT, period_start_utc TIMESTAMP_NTZ", latest_rows)
    )
    assert collect_sorted(periods_df) == [
        (1, "2018", 20180511, 20181231),
        (1, "2019", 20190101, 20191231),
        (1, "2020", 20200101, 20200229),
        (1, "L12M", 20190301, 20200229),
        (2, "2018", 20180511, 20180701),
        (2, "L12M", 20170702, 20180701),
    ]


@pytest.fixture(scope="module")
def marts(spark):
    ts = "2024-05-02T10:30Z"
    zero_mix = dict.fromkeys(FUELS, 0.0)
    readings = {
        1: (100, zero_mix | {"wind": 40.0, "imports": 20.0, "gas": 40.0}),
        2: (100, {"wind": 30.0, "gas": 70.0}),
        3: (300, zero_mix | {"imports": 100.0}),
        8: (500, {"gas": 100.0}),
        9: (50, {"gas": 100.0}),
        77: (1, {"wind": 100.0}),
    }
    return Marts(
        feeds.facts(
            spark,
            downloads=[
                download_row(1, "regional"),
                download_row(2, "prices"),
                download_row(3, "weather"),
            ],
            regional_feed=[
                regional_row(1, ts, region_id, intensity, mix=mix.items())
                for region_id, (intensity, mix) in readings.items()
            ],
            price_feed=[
                feeds.price_row(2, i, "ABC"[i], [(ts, price)])
                for i, price in enumerate((60, 10, 20))
            ],
            weather_feed=[
                feeds.weather_row(3, i, ["2024-05-02T10:00"], [wind])
                for i, wind in enumerate((3.9, 4.1, None))
            ],
        )
    )


def test_region_summary_clean_share_requires_all_clean_fuels_and_domestic_generation(
    marts,
):
    summary = collect_sorted(
        marts.region_summary.filter("period = 'L12M'"),
        "region_id",
        "greenest_rank",
        "clean_pct",
    )
    assert summary == [
        (1, 1, 50.0),
        (2, 1, None),
        (3, 3, None),
        (8, 2, None),
        (9, 1, None),
    ]


def test_region_half_hour_zero_fills_missing_fuels_and_uses_area_price_for_aggregates(
    marts,
):
    assert collect_sorted(
        marts.region_half_hour,
        "region_id",
        "season",
        "clean_pct",
        "price",
        "wind_speed_100m",
    ) == [
        (1, "Spring", 50.0, 60.0, 4.0),
        (2, "Spring", 30.0, 10.0, 4.0),
        (8, "Spring", 0.0, 15.0, 4.0),
        (9, "Spring", 0.0, 30.0, 4.0),
    ]
    assert collect_sorted(marts.area_prices, "area", "price") == [
        ("ALL", 30.0),
        ("North", 60.0),
        ("South", 15.0),
    ]


def test_wind_band_boundaries(spark):
    schema = "grid_id INT, region_id INT, clean_pct DOUBLE, gas_pct DOUBLE, price DOUBLE, wind_speed_100m DOUBLE"
    half_hours_df = make_df(
        spark,
        schema,
        [(1, 1, 50.0, 50.0, None, wind) for wind in (3.9, 4.0, 9.9, 10.0, None)],
    )
    assert collect_sorted(
        regional_marts.wind_bands(half_hours_df),
        "band_order",
        "band",
        "share_of_time",
        "price",
    ) == [
        (1, "Calm", 0.25, None),
        (2, "Breezy", 0.5, None),
        (3, "Windy", 0.25, None),
    ]


def test_calm_premium_rounds_half_toward_positive_infinity(spark):
    price_pairs = [(28.51, 15.12), (12.6, 10.1), (10.1, 12.6), (None, 1.0)]
    rows = [
        (1, i, band, 3, 9.0, price)
        for i, pair in enumerate(price_pairs)
        for band, price in zip(("Calm", "Windy"), pair)
    ]
    spread_df = insights.compute_band_spread(
        make_df(spark, BANDS_SCHEMA, [*rows, (1, 9, "Calm", 1, 1.0, 1.0)])
    )
    expected = [(0, 1.5, 13), (1, 1.5, 3), (2, 1.5, -2), (3, 1.5, None)]
    assert (
        collect_sorted(spread_df, "region_id", "calm_hours", "calm_premium") == expected
    )


def test_profile_extremes_break_ties_by_earliest_hour(spark):
    schema = "grid_id INT, region_id INT, season STRING, hour_uk INT, clean_pct DOUBLE, price DOUBLE"
    hourly_rows = [
        (18, 20.0, 30.0),
        (17, 20.0, 30.0),
        (15, 80.0, None),
        (22, 80.0, 5.0),
    ]
    profile_df = make_df(
        spark,
        schema,
        [
            *((1, 1, "Winter", *row) for row in hourly_rows),
            (1, 2, "Winter", 16, 1.0, None),
        ],
    )
    extremes_df = insights.find_profile_extremes(profile_df).drop("grid_id", "season")
    assert collect_sorted(extremes_df) == [
        (1, 15, 17, 17, True, True),
        (2, 16, 16, None, False, False),
    ]


def test_capacity_status_is_exact_at_thresholds(spark):
    capacity_df = make_capacity_df(
        spark,
        (1, "Solar", 2.4, 3.0),
        (1, "Onshore wind", 0.8, 1.0),
        (1, "Batteries", 24.6, 20.9),
        (1, "Offshore wind", None, 43.1),
        (2, "Solar", 1.0, 0.0),
        (3, "Offshore wind", 33.6, 43.1),
    )
    assert collect_sorted(
        capacity.compute_capacity_status(capacity_df),
        "grid_id",
        "technology",
        "status",
        "is_furthest_behind",
    ) == [
        (1, "Batteries", "on pace", False),
        (1, "Onshore wind", "a little behind", True),
        (1, "Solar", "a little behind", False),
        (2, "Solar", None, False),
        (3, "Offshore wind", "well behind", True),
    ]
    [pace] = collect_sorted(
        capacity.compute_capacity_pace(capacity_df).filter("grid_id = 3"),
        "past_pace",
        "needed_pace",
    )
    assert pace == pytest.approx((1.05, 5.46))


def test_region_ranking_and_priority_signals(spark):
    schema = (
        "grid_id BIGINT, period STRING, region_id BIGINT, region_name STRING, country STRING, is_aggregate BOOLEAN, "
        "clean_pct DOUBLE"
    )
    shares = [
        (1, "North", 90.0),
        (2, "North", 90.0),
        (3, "South", 30.0),
        (4, "South", 30.0),
        (5, "South", None),
    ]
    summary_df = make_df(
        spark,
        schema,
        [
            (1, "L12M", region_id, "", country, False, share)
            for region_id, country, share in shares
        ],
    )
    ranking = collect_sorted(
        insights.rank_regions(summary_df),
        "region_id",
        "position",
        "is_top",
        "is_bottom",
    )
    assert ranking == [
        (1, 1, True, False),
        (2, 2, True, True),
        (3, 3, True, True),
        (4, 4, False, True),
    ]

    shortfalls = [
        (1, "Solar", 0.0, 0.3),
        (1, "Batteries", 0.0, 0.1),
        (1, "Onshore wind", 0.0, 0.2),
        (2, "Solar", 1.0, 2.0),
    ]
    status_df = capacity.compute_capacity_status(make_capacity_df(spark, *shortfalls))
    bands_df = make_df(
        spark,
        BANDS_SCHEMA,
        [(1, 9, "Calm", 2, 10.0, 5.0), (2, 8, "Calm", 2, 90.0, 5.0)],
    )
    signals_df = insights.compute_priority_signals(
        status_df,
        summary_df,
        bands_df,
        make_df(spark, "grid_regions", feeds.REGIONS),
        "North",
    )
    assert collect_sorted(signals_df) == [
        (1, "Solar", 0.3, False, 2, 90.0, 3, 30.0, True, False),
        (2, "Solar", 1.0, True, None, None, None, None, False, False),
    ]
