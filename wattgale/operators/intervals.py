"""Date range joins.

Joining on a range condition alone compares every row with every range. To avoid this, each range is exploded into the
calendar years it spans, which allows an equi-join on year with the range condition as a filter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattgale.functions.columns import with_columns


def _explode_years(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
    years_expr = f"if({start_col} <= {end_col}, sequence(year({start_col}), year({end_col})), NULL)"
    return with_columns(ranges, join_year=f"explode({years_expr})")


def join_days(
    df: DataFrame,
    ranges: DataFrame,
    start_col: str,
    end_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the ranges that contain its `day` (both ends inclusive) and match on the `on` join keys."""
    joined_df = with_columns(df, join_year="year(day)").join(
        _explode_years(ranges, start_col, end_col), [*on, "join_year"]
    )
    return joined_df.filter(f"day BETWEEN {start_col} AND {end_col}").drop("join_year")


def join_overlaps(
    left: DataFrame,
    left_range: tuple[str, str],
    right: DataFrame,
    right_range: tuple[str, str],
    on: Sequence[str],
) -> DataFrame:
    """Return one row per pair of overlapping ranges, with their intersection as overlap_from and overlap_to.

    Each range is a (start, exclusive end) pair of column names.
    """
    joined_df = _explode_years(left, *left_range).join(
        _explode_years(right, *right_range), [*on, "join_year"]
    )
    start_cols, end_cols = map(", ".join, zip(left_range, right_range))
    overlaps = with_columns(
        joined_df,
        overlap_from=f"greatest({start_cols})",
        overlap_to=f"least({end_cols})",
    )
    return overlaps.filter(
        "overlap_from < overlap_to AND join_year = year(overlap_from)"
    ).drop("join_year")
