"""Determine each grid's expected download windows and which of them need fetching."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from wattgale.domain import SOURCES, Source
from wattgale.functions.columns import literal, is_in, position_in, with_columns
from wattgale.operators.ledger import WINDOW_KEY

# Publishers may revise a window for SETTLING_TIME after it ends; snapshots are refetched after SNAPSHOT_TTL.
SETTLING_TIME = timedelta(days=7)
SNAPSHOT_TTL = timedelta(days=7)


def _source_windows_sql(source: Source, as_of: date) -> str:
    """Return a SQL expression for the array of a source's windows that start on or before `as_of`."""
    origin_expr = literal(source.origin)
    as_of_expr = literal(as_of)
    if source.step:
        starts_expr = f"sequence({origin_expr}, greatest({origin_expr}, {as_of_expr}), INTERVAL {source.step})"
        end_expr = f"start + INTERVAL {source.step}"
    else:
        starts_expr = f"array({origin_expr})"
        end_expr = as_of_expr
    window_struct = f"struct('{source.name}' AS source, start AS window_start, {end_expr} AS window_end)"
    return f"transform(filter({starts_expr}, start -> start <= {as_of_expr}), start -> {window_struct})"


def build_expected_windows(
    grids: DataFrame, as_of: date, sources: Iterable[Source] = SOURCES.values()
) -> DataFrame:
    """Return every source's windows up to `as_of` for each distinct grid_id. The last window is not truncated."""
    window_arrays = ", ".join(_source_windows_sql(source, as_of) for source in sources)
    # Each ID explodes into over a thousand rows, so base the partition count on cores rather than input size.
    num_partitions = grids.sparkSession.sparkContext.defaultParallelism
    grid_ids = grids.select("grid_id").distinct().repartition(num_partitions, "grid_id")
    return grid_ids.selectExpr("grid_id", f"inline(concat({window_arrays}))")


def is_settled(settling_time: timedelta = SETTLING_TIME) -> str:
    """Return a SQL predicate for whether a ledger row's download was fetched late enough to be final."""
    return f"fetched_at >= CAST(window_end AS TIMESTAMP_NTZ) + INTERVAL {settling_time.total_seconds()} SECONDS"


def find_stale_windows(
    expected_windows: DataFrame,
    ledger: DataFrame,
    now: datetime,
    settling_time: timedelta = SETTLING_TIME,
    snapshot_ttl: timedelta = SNAPSHOT_TTL,
) -> DataFrame:
    """Return the expected windows that are `missing`, `unsettled` or `expired`, with a per-grid fetch_order."""
    is_snapshot = is_in(
        "source", (source.name for source in SOURCES.values() if not source.step)
    )
    reason_expr = f"""CASE WHEN {is_snapshot} THEN if(fetched_at < {literal(now - snapshot_ttl)}, 'expired', NULL)
                      WHEN NOT {is_settled(settling_time)} THEN 'unsettled' END"""
    fetched_windows = ledger.selectExpr(
        *WINDOW_KEY, f"{reason_expr} AS reason", "fetched_at"
    )
    classified_df = with_columns(
        expected_windows.join(fetched_windows, WINDOW_KEY, "left"),
        reason="if(fetched_at IS NULL, 'missing', reason)",
    )
    window_spec = (
        f"PARTITION BY grid_id ORDER BY {position_in('source', SOURCES)}, window_start"
    )
    return with_columns(
        classified_df.filter("reason IS NOT NULL"),
        fetch_order=f"row_number() OVER ({window_spec})",
    )
