"""Analysis of the relationship between electricity price and wind speed.

`join_daily_price_wind` aggregates the facts to one row per grid and day, so window partitions here stay small.
"""

from pyspark.sql import DataFrame

from wattgale.functions.columns import named_aggregates, union_all
from wattgale.functions.numbers import TOLERANCE, round_half_even
from wattgale.functions.timekeys import (
    epoch_seconds_to_date,
    epoch_seconds,
    key_to_date,
    local_seconds,
)


def join_daily_price_wind(
    prices: DataFrame, weather: DataFrame, wind_timezone: str | None = None
) -> DataFrame:
    """Return the daily mean price and wind speed with their sample counts, for days that have both.

    Prices are grouped by local date. Wind speeds are grouped by UTC date, or by the date in `wind_timezone` if given.
    """
    seconds_expr = (
        local_seconds("hour_start_utc", wind_timezone)
        if wind_timezone
        else epoch_seconds("hour_start_utc")
    )
    readings = [
        prices.selectExpr(
            "grid_id", f"{key_to_date('date_key')} AS day", "price_p_kwh"
        ),
        weather.selectExpr(
            "grid_id",
            f"{epoch_seconds_to_date(seconds_expr)} AS day",
            "wind_speed_100m",
        ),
    ]
    daily_aggs = named_aggregates(
        price="try_divide(double(sum(price_p_kwh)), count(price_p_kwh))",
        wind="try_divide(double(sum(wind_speed_100m)), count(wind_speed_100m))",
        prices="count(price_p_kwh)",
        winds="count(wind_speed_100m)",
    )
    return (
        union_all(readings)
        .groupBy("grid_id", "day")
        .agg(*daily_aggs)
        .filter("prices > 0 AND winds > 0")
    )


def flag_storm_days(
    days: DataFrame, damaging_gusts: DataFrame, min_regions: int = 3
) -> DataFrame:
    """Add damaged_regions, the day's count of regions with a damaging gust, and is_storm if it reaches `min_regions`."""
    region_counts = damaging_gusts.groupBy("day").agg(
        *named_aggregates(hit="count(DISTINCT region_id)")
    )
    return days.join(region_counts, "day", "left").selectExpr(
        *days.columns,
        "coalesce(hit, 0) AS damaged_regions",
        f"coalesce(hit, 0) >= {min_regions} AS is_storm",
    )


def with_relative_price(days: DataFrame) -> DataFrame:
    """Add each day's price relative to its monthly mean, so that high-price years do not mask the effect of wind."""
    with_monthly_mean = days.selectExpr(
        "grid_id",
        "day",
        "price",
        "wind",
        "avg(price) OVER (PARTITION BY grid_id, trunc(day, 'month')) AS month_price",
    )
    return with_monthly_mean.selectExpr(
        "*", "try_divide(price, month_price) - 1 AS relative"
    )


def with_wind_decile(days: DataFrame, bins: int = 10) -> DataFrame:
    """Add `decile`, the day's wind speed bin, using the grid's interpolated quantiles as bin edges.

    Unlike `ntile`, tied values share a bin, a value on an edge falls in the lower bin, and bins may be empty.
    """
    wind_window = "OVER (PARTITION BY grid_id ORDER BY wind)"
    ranked = days.selectExpr(
        "*",
        f"row_number() {wind_window} - 1 AS place",
        f"coalesce(lead(wind) {wind_window} - wind, 0) AS step",
        "count(*) OVER (PARTITION BY grid_id) - 1 AS last_place",
    )
    bin_edges = (
        f"max(if(place = last_place * {k} DIV {bins}, wind + step * (last_place * {k} % {bins}) / {bins}, NULL))"
        for k in range(1, bins)
    )
    above_edge_flags = (
        f"int(wind > {edge} OVER (PARTITION BY grid_id) + {TOLERANCE})"
        for edge in bin_edges
    )
    return ranked.selectExpr(
        *days.columns, f"{' + '.join(['1', *above_edge_flags])} AS decile"
    )


def _round_to_one_decimal(**expressions: str) -> dict[str, str]:
    return {
        name: round_half_even(expression, 1) for name, expression in expressions.items()
    }


def wind_deciles(relative_prices: DataFrame, bins: int = 10) -> DataFrame:
    """Return mean wind speed, price and relative price per grid and wind bin, numbered from calmest to windiest."""
    means = _round_to_one_decimal(
        wind_ms="avg(wind)", price_p="avg(price)", vs_month_pct="100 * avg(relative)"
    )
    return (
        with_wind_decile(relative_prices, bins)
        .groupBy("grid_id", "decile")
        .agg(*named_aggregates(days="count(*)", **means))
    )


def price_wind_summary(flagged_days: DataFrame, bins: int = 10) -> DataFrame:
    """Summarize prices on each grid's calmest, windiest and storm days. Expects relative prices and storm flags."""
    calm_filter = "FILTER (WHERE decile = 1)"
    windy_filter = f"FILTER (WHERE decile = {bins})"
    price_aggs = _round_to_one_decimal(
        calm_vs_month_pct=f"100 * avg(relative) {calm_filter}",
        windy_vs_month_pct=f"100 * avg(relative) {windy_filter}",
        storm_vs_month_pct="100 * avg(relative) FILTER (WHERE is_storm)",
        calm_minus_windy_p=f"avg(price) {calm_filter} - avg(price) {windy_filter}",
    )
    grouped = with_wind_decile(flagged_days, bins).groupBy("grid_id")
    return grouped.agg(
        *named_aggregates(
            first_day="min(day)",
            last_day="max(day)",
            days="count(*)",
            storm_days="count_if(is_storm)",
        ),
        *named_aggregates(**price_aggs),
    )
