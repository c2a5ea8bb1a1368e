"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wattgale.functions.columns import named_aggregates, literal, with_columns
from wattgale.operators.joins import broadcast_if_small

# Buckets per factor of e. Bucket width is about 0.01% of the value, so gusts up to 100 m/s need under 40,000 buckets.
_BUCKET_RESOLUTION = 8192


def _with_log_bucket(df: DataFrame, column: str, resolution: int) -> DataFrame:
    return with_columns(
        df,
        slice=f"coalesce(floor(signum({column}) * log1p(abs({column})) * {resolution}), 0)",
    )


def _find_quantile_buckets(
    values: DataFrame, by: Sequence[str], qs: Sequence[float]
) -> DataFrame:
    """Find the one or two buckets containing `position` per group and `q`, with the count of values `below` each."""
    partition_clause = f"PARTITION BY {', '.join(by)}"
    histogram = values.groupBy(*by, "slice").agg(*named_aggregates(size="sum(copies)"))
    below = f"sum(size) OVER ({partition_clause} ORDER BY slice) - size"
    total = f"sum(size) OVER ({partition_clause})"
    exploded = with_columns(
        with_columns(histogram, below=below, total=total),
        q=f"explode({literal(map(float, qs))})",
    )
    with_position = with_columns(exploded, position="(total - 1) * q")
    return with_position.filter(
        "below <= ceil(position) AND below + size > floor(position)"
    )


def _interpolate_quantiles(
    values: DataFrame, by: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Interpolate quantiles from the distinct values in the target buckets and their frequencies (`copies`)."""
    partition_clause = f"PARTITION BY {', '.join(by)}, q"
    cumulative_count = f"min(below) OVER ({partition_clause}) + sum(copies) OVER ({partition_clause} ORDER BY {column})"
    bounds = (
        with_columns(values, at_or_below=cumulative_count)
        .groupBy(*by, "q", "position")
        .agg(
            *named_aggregates(
                low=f"min({column}) FILTER (WHERE at_or_below > floor(position))",
                high=f"min({column}) FILTER (WHERE at_or_below > ceil(position))",
            )
        )
    )
    return bounds.selectExpr(
        *by, "q", f"low + (position - floor(position)) * (high - low) AS {alias}"
    )


def exact_quantile(
    df: DataFrame, by: Sequence[str], column: str, q: float, alias: str
) -> DataFrame:
    """Compute the q quantile of a finite-valued column per group, interpolated linearly at position (n - 1) * q.

    The built-in `percentile` collects each group's distinct values in one task. This function instead counts each
    value's occurrences, uses a fine-grained histogram to find the one or two buckets containing the target position,
    and sorts only the distinct values in those buckets.
    """
    values = (
        df.dropna(subset=[*by, column])
        .groupBy(*by, column)
        .agg(*named_aggregates(copies="count(*)"))
    )
    values = _with_log_bucket(values, column, _BUCKET_RESOLUTION)
    return _interpolate_quantiles(
        values.join(_find_quantile_buckets(values, by, [q]), [*by, "slice"]),
        by,
        column,
        alias,
    ).drop("q")


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    qs: Sequence[float],
    alias: str,
    n_groups: int,
    resolution: int = 64,
) -> DataFrame:
    """Like `exact_quantile`, with one row per `q`, for non-null, high-cardinality values. Group keys may be null.

    Counting occurrences of such values would shuffle nearly every row, so the input is scanned twice instead: for the
    histogram, then for the values in the target buckets. `n_groups` is an upper bound on the number of groups.
    """
    values = with_columns(_with_log_bucket(df, column, resolution), copies="1L")
    buckets = _find_quantile_buckets(values, by, qs).withColumnsRenamed(
        {key: f"wanted_{key}" for key in (*by, "slice")}
    )
    join_condition = expr(
        " AND ".join(f"{key} <=> wanted_{key}" for key in (*by, "slice"))
    )
    candidates = values.join(
        broadcast_if_small(buckets, rows=2 * len(qs) * n_groups), join_condition
    )
    candidates = candidates.groupBy(*by, "q", "position", "below", column)
    return _interpolate_quantiles(
        candidates.agg(*named_aggregates(copies="count(*)")), by, column, alias
    )
