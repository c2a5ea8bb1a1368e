"""Tariff versions and their validity periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattgale.functions.columns import named_aggregates, with_columns
from wattgale.functions.timekeys import parse_day
from wattgale.operators.intervals import join_overlaps


def merge_versions(
    products: DataFrame, prefix: str = "AGILE", excluded: str = "OUTGOING"
) -> DataFrame:
    """Merge each grid's known tariff versions with matching codes from the product catalogue.

    A code matches if it starts with `prefix` and does not contain `excluded`. A version's on_sale date is its earliest
    listed date. The catalogue never overrides the date of a known version.
    """
    code = col("code")
    matching = products.filter(
        col("is_known") | (code.startswith(prefix) & ~code.contains(excluded))
    )
    parsed = with_columns(
        matching, listed=parse_day("left(available_from, 10)")
    ).filter("listed IS NOT NULL")
    return parsed.groupBy("grid_id", "code").agg(
        *named_aggregates(
            on_sale="coalesce(min(listed) FILTER (WHERE is_known), min(listed))",
            is_new="NOT bool_or(is_known)",
        )
    )


def split_by_validity(windows: DataFrame, versions: DataFrame) -> DataFrame:
    """Split each window at the dates when the grid's tariff version changes.

    A version is valid until the next one goes on sale. If versions share a date, only the greatest code applies.
    Deduplicating them first leaves at most one row per grid and day to sort.
    """
    max_end_dates = windows.groupBy("grid_id").agg(F.max("window_end").alias("horizon"))
    deduplicated = (
        versions.groupBy("grid_id", "on_sale")
        .agg(F.max("code").alias("code"))
        .join(max_end_dates, "grid_id")
    )
    validity = deduplicated.selectExpr(
        "* EXCEPT (horizon)",
        "least(lead(on_sale) OVER (PARTITION BY grid_id ORDER BY on_sale), horizon) AS off_sale",
    )
    overlaps = join_overlaps(
        windows,
        ("window_start", "window_end"),
        validity,
        ("on_sale", "off_sale"),
        on=["grid_id"],
    )
    return overlaps.selectExpr(
        "grid_id",
        "window_start",
        "code",
        "overlap_from AS valid_from",
        "overlap_to AS valid_to",
    )
