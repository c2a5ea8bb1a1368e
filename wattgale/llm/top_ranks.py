"""Ranking the best rows of a large table, where even those are too many for one task.

Counting jobs bisect first the scores and then the ids that tie at the last score, which finds the cutoff without a
shuffle. Only the rows above it are then sorted, in ranges that are numbered side by side.
"""

from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from wattgale.functions.columns import literal
from wattgale.llm.frames import materialise_step, unique_column_name
from wattgale.llm.tasks import sizes_to_offsets

# One job counts at the midpoints of all intervals that this many further halvings can lead to.
BISECTIONS_PER_JOB = 4

_MAX_ID = 2**63 - 1
# `monotonically_increasing_id` holds the partition above this many bits, and the row's place in it below.
_ROW_POSITION_BITS = 33


def find_kth_smallest_key(
    rows: DataFrame, key: Column, wanted: int, halvings: int = BISECTIONS_PER_JOB
) -> tuple[int, int]:
    """The `wanted`-th smallest of an integer key, counted from 1, and how many rows have a smaller one."""
    keys = rows.select(key.alias("key"))
    (low, high), below = keys.selectExpr("min(key)", "max(key)").first(), 0
    while low < high:
        probes = sorted(
            {low + ((high - low) * step >> halvings) for step in range(1, 2**halvings)}
        )
        counts = keys.selectExpr(
            *(f"count_if(key <= {probe})" for probe in probes)
        ).first()
        too_low = bisect_left(counts, wanted)
        if too_low < len(probes):
            high = probes[too_low]
        if too_low > 0:
            low, below = probes[too_low - 1] + 1, counts[too_low - 1]
    return low, below


def _with_global_rank(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add each row's `rank` from 1. Only the size of each range comes to the driver."""
    place = unique_column_name(rows, "_place")
    # Distinct places let the range partitioner split a run of rows that are equal in `order`.
    distinct = rows.withColumn(place, monotonically_increasing_id())
    ranged = distinct.repartitionByRange(*order, place).sortWithinPartitions(
        *order, place
    )
    placed = materialise_step(
        ranged.withColumn(place, monotonically_increasing_id()), "ranges"
    )
    part = shiftright(place, _ROW_POSITION_BITS).cast("INT")
    sizes = dict(placed.groupBy(part).count().collect())
    starts = expr(
        literal(
            sizes_to_offsets(
                [sizes.get(number, 0) for number in range(max(sizes))]
            ).tolist()
        )
    )
    return placed.withColumn(
        "rank", starts[part] + col(place) % 2**_ROW_POSITION_BITS + 1
    ).drop(place)


def with_top_ranks(
    rows: DataFrame, k: int, score_col: str = "score", id_col: str = "doc_id"
) -> DataFrame:
    """Add a `rank` from 1 to `k` to the rows with the highest scores, and null to the others.

    `rows` must be a stored table of at least `k` rows, with integer ids and integer scores that are not null. Of equal
    scores the smaller id ranks first and a null id last. Rows that are equal in both get consecutive ranks.
    """
    unranked = rows.withColumn("rank", lit(None).cast("BIGINT"))
    if k == 0:
        return unranked
    falling = bitwise_not(score_col)
    tie_break = coalesce(id_col, lit(_MAX_ID))
    last_score, n_better = find_kth_smallest_key(rows, falling, k)
    last_id, _ = find_kth_smallest_key(
        rows.filter(falling == last_score), tie_break, k - n_better
    )
    is_selected = (falling < last_score) | (
        (falling == last_score) & (tie_break <= last_id)
    )
    ranked = _with_global_rank(
        rows.filter(is_selected), [desc(score_col), asc_nulls_last(id_col)]
    )
    return ranked.withColumn("rank", when(col("rank") <= k, col("rank"))).union(
        unranked.filter(~is_selected)
    )
