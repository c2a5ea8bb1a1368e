"""Counts of the records rejected by the weather, price and gust loaders, by `owner_id` and `reason`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattgale.functions.columns import named_aggregates, union_all, with_columns
from wattgale.functions.numbers import finite
from wattgale.functions.timekeys import parse_day, parse_minute
from wattgale.operators import conform, storms


def _count_rejections(
    feed_name: str, owner_col: str, rejected_rows: DataFrame, elements: DataFrame
) -> DataFrame:
    """Sum `records` over the rejected feed rows and exploded array elements that have a rejection `reason`."""
    rejected_rows = with_columns(rejected_rows, whole_row="true", records="1L")
    combined = union_all([rejected_rows, with_columns(elements, whole_row="false")])
    tagged = combined.selectExpr(
        f"'{feed_name}' AS feed",
        f"{owner_col} AS owner_id",
        "reason",
        "whole_row",
        "records",
    )
    rejected = tagged.filter("reason IS NOT NULL AND records > 0")
    return rejected.groupBy("feed", "owner_id", "reason", "whole_row").agg(
        *named_aggregates(records="sum(records)")
    )


def _with_array_mismatch_reason(
    rejected: DataFrame, array_cols: Sequence[str]
) -> DataFrame:
    has_null_array = " OR ".join(f"{name} IS NULL" for name in array_cols)
    return with_columns(
        rejected, reason=f"if({has_null_array}, 'null_list', 'unequal_lists')"
    )


def _with_rejection_reason(
    elements: DataFrame, time_expr: str, in_date_range: str, has_value: str
) -> DataFrame:
    """Add the parsed time (`moment`) and the first matching rejection `reason`, if any, to each array element."""
    reason_expr = f"""CASE WHEN moment IS NULL THEN 'bad_time' WHEN NOT ({in_date_range}) THEN 'outside_dates'
                      WHEN ({has_value}) IS NOT TRUE THEN 'no_value' END"""
    return elements.selectExpr(
        "*", f"{time_expr} AS moment", f"{reason_expr} AS reason", "1L AS records"
    )


def count_weather_rejections(records: DataFrame) -> DataFrame:
    """Count the records rejected by `conform.build_weather`, per grid."""
    hours = conform.explode_weather_hours(records)
    validated = _with_rejection_reason(
        hours, parse_minute("time"), conform.in_bounds("moment"), conform.HAS_WEATHER
    )
    return _count_rejections(
        "weather",
        "grid_id",
        _with_array_mismatch_reason(
            conform.get_rejected_weather(records), conform.WEATHER_ARRAY_COLUMNS
        ),
        validated,
    )


def count_price_rejections(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Count the records rejected by `conform.build_prices`, per grid.

    All but one of the valid rates for the same time and region count as duplicates.
    """
    rates = conform.explode_rates(records, regions)
    validated = _with_rejection_reason(
        rates, parse_minute("rate.from"), conform.in_bounds("moment"), conform.HAS_PRICE
    )
    counts = validated.groupBy("grid_id", "region_id", "moment", "reason").agg(
        *named_aggregates(records="count(*)")
    )
    rejected_rates = with_columns(
        counts,
        records="records - int(reason IS NULL)",
        reason="coalesce(reason, 'repeat')",
    )
    unmatched_rows = with_columns(
        conform.get_rejected_prices(records, regions), reason="'unknown_letter'"
    )
    return _count_rejections("prices", "grid_id", unmatched_rows, rejected_rates)


def gusts(feed: DataFrame) -> DataFrame:
    """Count the records rejected by `storms.parse_gust_readings`, per site."""
    validated = _with_rejection_reason(
        storms.explode_gust_days(feed), parse_day("time"), "true", finite("gust_ms")
    )
    return _count_rejections(
        "gusts",
        "site_id",
        _with_array_mismatch_reason(
            storms.rejected_gusts(feed), storms.GUST_ARRAY_COLUMNS
        ),
        validated,
    )
