"""Operators for the ledger, which tracks the current download for each grid, source and window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattgale.functions.columns import named_aggregates, is_in, union_all, with_columns
from wattgale.functions.numbers import round_half_away
from wattgale.operators.joins import broadcast_if_small

WINDOW_KEY = ["grid_id", "source", "window_start"]
_DOWNLOAD_COLUMNS = [
    "window_end",
    "download_id",
    "compressed_bytes",
    "fetched_at",
    "loaded_at",
]
LEDGER_COLUMNS = [*WINDOW_KEY, *_DOWNLOAD_COLUMNS]


def get_latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return the latest download per window, by fetched_at then download_id, with a count of those it `superseded`.

    The latest download is selected regardless of its content. Using max allows partial aggregation: each task reduces
    its rows for a frequently fetched window to one before the shuffle.
    """
    latest_expr = (
        "max(struct(fetched_at, download_id, window_end, compressed_bytes, loaded_at))"
    )
    windows = downloads.groupBy(*WINDOW_KEY).agg(
        *named_aggregates(newest=latest_expr, superseded="count(*) - 1")
    )
    return windows.selectExpr(
        *WINDOW_KEY, *(f"newest.{column}" for column in _DOWNLOAD_COLUMNS), "superseded"
    )


def upsert(
    ledger: DataFrame,
    updates: DataFrame,
    keep: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Upsert `updates` into the ledger as pending, where the window is new or the stored download is older.

    Stale and duplicate updates are ignored, so arrival order does not matter. The ledger's `keep` columns are
    window-level and are preserved on replacement. The `carry` columns come from the selected download, if present.
    """
    update_columns = [
        column
        for column in (*LEDGER_COLUMNS, *carry)
        if column != "loaded_at" and column in updates.columns
    ]
    existing = ledger.selectExpr(*LEDGER_COLUMNS, *carry, *keep, "true AS is_stored")
    value_fields = ", ".join(["window_end", "compressed_bytes", "loaded_at", *carry])
    latest_expr = f"max(struct(fetched_at, download_id, is_stored, {value_fields}))"
    grouped = union_all(
        [existing, updates.selectExpr(*update_columns, "false AS is_stored")]
    ).groupBy(*WINDOW_KEY)
    merged = grouped.agg(
        *named_aggregates(
            newest=latest_expr, **{column: f"max({column})" for column in keep}
        )
    )
    return merged.selectExpr(
        *WINDOW_KEY,
        *(f"newest.{column}" for column in (*_DOWNLOAD_COLUMNS, *carry)),
        *keep,
    )


def diff_ledgers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the `after` ledger with each window's `action` relative to `before`: inserted, replaced or kept."""
    previous_ids = before.selectExpr(*WINDOW_KEY, "download_id AS earlier_id")
    action_expr = "if(earlier_id IS NULL, 'inserted', if(earlier_id = download_id, 'kept', 'replaced'))"
    return after.join(previous_ids, WINDOW_KEY, "left").selectExpr(
        *LEDGER_COLUMNS, f"{action_expr} AS action"
    )


def summarize_ledger(
    ledger: DataFrame, by: Sequence[str] = ("grid_id", "source")
) -> DataFrame:
    """Summarize source, window and pending window counts, date range and compressed size in MiB per group."""
    return ledger.groupBy(*by).agg(
        *named_aggregates(
            sources="count(DISTINCT source)",
            windows="count(*)",
            not_loaded="count_if(loaded_at IS NULL)",
            first_window="min(window_start)",
            last_window="max(window_end)",
            mib_compressed=round_half_away("sum(compressed_bytes) / 1048576", 1),
        )
    )


def filter_by_sources(df: DataFrame, *sources: str) -> DataFrame:
    """Filter downloads or windows to the given sources."""
    return df.filter(is_in("source", sources))


def with_bounds(downloads: DataFrame) -> DataFrame:
    """Add the window bounds as timestamps from_utc and until_utc, cast once per window rather than per reading."""
    return downloads.selectExpr(
        "*",
        "CAST(window_start AS TIMESTAMP_NTZ) AS from_utc",
        "CAST(window_end AS TIMESTAMP_NTZ) AS until_utc",
    )


def with_run_year(windows: DataFrame) -> DataFrame:
    """Add run_year, the start year of the window or, for a run of overlapping windows, of the first in the run.

    This ensures that all readings for the same grid, source and timestamp come from windows with the same run_year.
    """
    window_prefix = "PARTITION BY grid_id, source ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    with_previous_end = with_columns(
        windows, reached=f"max(window_end) OVER ({window_prefix} 1 PRECEDING)"
    )
    run_start_expr = f"max(if(window_start < reached, NULL, window_start)) OVER ({window_prefix} CURRENT ROW)"
    return with_columns(with_previous_end, run_year=f"year({run_start_expr})").drop(
        "reached"
    )


def current_records(
    feed: DataFrame,
    windows: DataFrame,
    source: str,
    carry: Sequence[str] = (),
    n_windows: int | None = None,
) -> DataFrame:
    """Return the feed rows for the downloads in `windows`, with their grid, window, bounds and `carry` columns.

    `n_windows` is the number of windows for this source, if already known.
    """
    selected = filter_by_sources(windows, source).selectExpr(
        "download_id", "grid_id", "window_start", "window_end", *carry
    )
    return feed.drop("grid_id").join(
        broadcast_if_small(with_bounds(selected), rows=n_windows), "download_id"
    )


def current_documents(
    downloads: DataFrame, windows: DataFrame, source: str, n_windows: int | None = None
) -> DataFrame:
    """Return the downloads for `source` that are referenced in `windows`, with their bodies and bounds."""
    selected = broadcast_if_small(filter_by_sources(windows, source), rows=n_windows)
    return with_bounds(
        filter_by_sources(downloads, source).join(selected, "download_id", "left_semi")
    )
