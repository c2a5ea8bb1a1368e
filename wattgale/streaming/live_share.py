"""Each region's clean share for the latest half-hour, computed from the live regional feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattgale.domain import CLEAN_FUELS
from wattgale.functions.columns import named_aggregates, pushdown_barrier, with_columns
from wattgale.functions.numbers import finite
from wattgale.functions.timekeys import parse_minute
from wattgale.sources.storage import SnapshotTable
from wattgale.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    read_file_stream,
)

_KEY_COLUMNS = ["grid_id", "region_id"]
_SCHEMA = "grid_id BIGINT, region_id BIGINT, period_start_utc TIMESTAMP_NTZ, download_id BIGINT, clean_pct DOUBLE"


def _get_latest_shares(shares: DataFrame) -> DataFrame:
    latest_sql = "max(struct(period_start_utc, download_id, clean_pct))"
    return (
        shares.groupBy(*_KEY_COLUMNS)
        .agg(*named_aggregates(newest=latest_sql))
        .select(*_KEY_COLUMNS, "newest.*")
    )


def latest_clean_share(
    feed: DataFrame, clean_fuels: Sequence[str] = CLEAN_FUELS
) -> DataFrame:
    """Return the latest half-hour's clean share per grid and region. `feed` may be a batch or streaming DataFrame.

    The first entry for each fuel is used, and missing fuels default to 0. The denominator excludes imports and is
    clamped to at least 1. Timestamp ties are broken by highest download_id, then highest share, so the result is
    independent of arrival order and the state is one row per region.
    """
    timestamped = with_columns(
        feed, period_start_utc=pushdown_barrier(parse_minute("period_from"))
    )
    mixes = timestamped.dropna(subset=["period_start_utc", "region_id"]).selectExpr(
        *_KEY_COLUMNS,
        "period_start_utc",
        "download_id",
        "generationmix.fuel AS fuels",
        "generationmix.perc AS shares",
    )
    fuels = [*clean_fuels, "imports"]
    pivoted = mixes.selectExpr(
        "*",
        *(f"get(shares, int(array_position(fuels, '{f}')) - 1) AS {f}" for f in fuels),
    )
    *clean_shares, import_share = (f"if({finite(fuel)}, {fuel}, 0)" for fuel in fuels)
    clean_pct = f"100 * ({' + '.join(clean_shares)}) / greatest(100 - {import_share}, 1) AS clean_pct"
    return _get_latest_shares(pivoted.selectExpr("*", clean_pct))


def get_share_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of latest clean shares."""
    return SnapshotTable(spark, path, _SCHEMA)


def update_shares(
    landing: str,
    checkpoint: str,
    table: SnapshotTable,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Update `table` with the regional feed rows that have landed since the last call."""

    def upsert(updates: DataFrame, _: int) -> None:
        table.replace(_get_latest_shares(table.read_or_empty().unionByName(updates)))

    feed = read_file_stream(table.spark, "regional_feed", landing, files_per_batch)
    process_available_batches(latest_clean_share(feed), checkpoint, upsert)
