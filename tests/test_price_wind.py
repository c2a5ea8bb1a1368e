from datetime import timedelta
from decimal import Decimal

from tests.support import parse_ts, day, make_df, collect_sorted
from wattgale.domain import FACTS
from wattgale.operators import price_wind

DAILY_SCHEMA = "grid_id BIGINT, day DATE, price DOUBLE, wind DOUBLE"


def test_prices_group_by_local_date_and_wind_by_utc_date_by_default(spark):
    prices_df = make_df(
        spark,
        FACTS["prices"].schema,
        [{"grid_id": 1, "date_key": 20240602, "price_p_kwh": Decimal(9)}],
    )
    readings = [
        ("2024-06-01 23:00", Decimal(2)),
        ("2024-06-02 12:00", Decimal(6)),
        ("2024-06-02 13:00", None),
    ]
    rows = [
        {"grid_id": 1, "hour_start_utc": parse_ts(hour), "wind_speed_100m": wind}
        for hour, wind in readings
    ]
    weather_df = make_df(spark, FACTS["weather"].schema, rows)
    assert collect_sorted(price_wind.join_daily_price_wind(prices_df, weather_df)) == [
        (1, day("2024-06-02"), 9, 6, 1, 1)
    ]
    local_tz_df = price_wind.join_daily_price_wind(
        prices_df, weather_df, "Europe/London"
    )
    assert collect_sorted(local_tz_df) == [(1, day("2024-06-02"), 9, 4, 1, 2)]


def test_relative_price_is_null_when_monthly_mean_is_zero(spark):
    rows = [
        (1, day("2024-01-01"), 5.0, 1.0),
        (1, day("2024-01-31"), -5.0, 1.0),
        (1, day("2025-01-01"), 7.0, 1.0),
    ]
    relative_df = price_wind.with_relative_price(make_df(spark, DAILY_SCHEMA, rows))
    assert collect_sorted(relative_df, "month_price", "relative") == [
        (0, None),
        (0, None),
        (7, 0),
    ]


def test_wind_deciles_split_at_quantiles_and_keep_ties_in_same_bin(spark):
    winds = {1: range(3045), 2: [1] * 8 + [2, 3], 3: [4]}
    start_date = day("2010-01-01")
    rows = [
        (grid_id, start_date + timedelta(i), 1.0, float(wind))
        for grid_id in winds
        for i, wind in enumerate(winds[grid_id])
    ]
    deciles_df = price_wind.wind_deciles(
        price_wind.with_relative_price(make_df(spark, DAILY_SCHEMA, rows))
    )
    bins = collect_sorted(deciles_df, "grid_id", "decile", "days")
    assert [days for grid_id, _, days in bins if grid_id == 1] == [
        305,
        304,
        305,
        304,
        305,
        304,
        304,
        305,
        304,
        305,
    ]
    assert bins[10:] == [(2, 1, 8), (2, 9, 1), (2, 10, 1), (3, 1, 1)]


def test_storm_day_requires_three_distinct_regions(spark):
    daily_df = make_df(
        spark,
        DAILY_SCHEMA,
        [
            (1, day(f"2024-01-0{n}"), price, n)
            for n, price in ((1, 30.0), (2, 20.0), (3, 10.0))
        ],
    )
    damage_rows = [(day("2024-01-02"), region) for region in (1, 1, 2)] + [
        (day("2024-01-03"), region) for region in (1, 2, 3)
    ]
    flagged_df = price_wind.flag_storm_days(
        price_wind.with_relative_price(daily_df),
        make_df(spark, "day DATE, region_id INT", damage_rows),
    )
    assert collect_sorted(flagged_df, "damaged_regions", "is_storm") == [
        (0, False),
        (2, False),
        (3, True),
    ]
    summary_df = price_wind.price_wind_summary(flagged_df)
    assert collect_sorted(summary_df) == [
        (1, day("2024-01-01"), day("2024-01-03"), 3, 1, 50, -50, -50, 20)
    ]
