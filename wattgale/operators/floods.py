"""Aggregate flood warnings into flood loss units per region and day."""

from pyspark.sql import DataFrame

from wattgale.functions.columns import named_aggregates, is_in, with_columns
from wattgale.operators.joins import broadcast_if_small

# Lowercased message types that count as a loss. Alerts, watches and updates are excluded.
SEVERE_TYPE = "severe flood warning"
COUNTED_TYPES = ("flood warning", SEVERE_TYPE)


def with_region(df: DataFrame, areas: DataFrame, prefix_length: int = 3) -> DataFrame:
    """Add region_id and matched_by by looking up each row's area `code`, and drop unmatched rows.

    Retired codes are missing from `areas`. A code's prefix identifies the issuing team, so they fall back to the most
    common region among areas with that prefix. Ties go to the lowest region_id.
    """
    prefix_expr = f"left(code, {prefix_length})"
    code_lookup = areas.filter("region_id IS NOT NULL").selectExpr(
        "code", "region_id AS own_region"
    )
    prefix_lookup = (
        with_columns(code_lookup, team=prefix_expr)
        .groupBy("team")
        .agg(*named_aggregates(team_region="mode(own_region, true)"))
    )
    prefixed_df = with_columns(df.filter("code IS NOT NULL"), team=prefix_expr)
    matched_df = prefixed_df.join(code_lookup, "code", "left").join(
        broadcast_if_small(prefix_lookup), "team"
    )
    return matched_df.selectExpr(
        *df.columns,
        "coalesce(own_region, team_region) AS region_id",
        "if(own_region IS NULL, 'prefix', 'code') AS matched_by",
    )


def resolve_regions(warnings: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the region and `messages` count for each area code in `warnings` that maps to a region."""
    code_counts = warnings.groupBy("code").agg(*named_aggregates(messages="count(*)"))
    return with_region(code_counts, areas).select(
        "code", "region_id", "matched_by", "messages"
    )


def count_daily_warnings(warnings: DataFrame, areas: DataFrame) -> DataFrame:
    """Count qualifying `warnings` per region and issue date, with the `severe` count and the latest issue time.

    Pre-aggregating by code and day avoids join skew: even a high-volume area contributes only one row per day.
    """
    qualifying_df = warnings.filter(
        f"{is_in('lower(type)', COUNTED_TYPES)} AND issued IS NOT NULL"
    )
    by_code_day = with_columns(qualifying_df, day="date(issued)").groupBy("code", "day")
    daily_code_counts = by_code_day.agg(
        *named_aggregates(
            warnings="count(*)",
            severe=f"count_if(lower(type) = '{SEVERE_TYPE}')",
            last_issued="max(issued)",
        )
    )
    by_region_day = with_region(daily_code_counts, areas).groupBy("region_id", "day")
    return by_region_day.agg(
        *named_aggregates(
            warnings="sum(warnings)",
            severe="sum(severe)",
            last_issued="max(last_issued)",
        )
    )


def flood_losses(warnings: DataFrame, areas: DataFrame) -> DataFrame:
    """Return flood losses per region and day. Each qualifying warning is one unit of loss, regardless of severity."""
    return count_daily_warnings(warnings, areas).selectExpr(
        "region_id", "day", "warnings", "double(warnings) AS loss"
    )
