"""Queries that backfill a stream from a full input table, restarting between batches, and return its result."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattgale.plans import export
from wattgale.plans.hazards import Hazards
from wattgale.plans.warehouse import Warehouse
from wattgale.queries import AS_OF
from wattgale.sources.publishing import ReleaseStore
from wattgale.sources.storage import scratch_folder
from wattgale.sources.tables import Tables
from wattgale.streaming import flood_counts, live_share, refresh
from wattgale.streaming.runner import replay


def stream_refresh(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Stream all downloads into a new warehouse, publish the grids that pass the checks, and report on every window."""
    tables = Tables(spark, data_dir)
    root = scratch_folder(spark, "refresh")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    warehouse.set_up(tables)
    consume = partial(
        refresh.refresh_warehouse,
        f"{root}/landing",
        f"{root}/progress",
        tables,
        warehouse,
        now,
    )
    replay(tables["downloads"], f"{root}/landing", ["download_id"], consume)
    facts = warehouse.read()
    export.check_and_publish(facts, ReleaseStore(spark, f"{root}/published"), now)
    return refresh.build_window_report(facts)


def latest_clean_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the regional feed, and return each region's clean share for its latest half-hour."""
    root = scratch_folder(spark, "live-share")
    table = live_share.get_share_table(spark, f"{root}/shares")
    consume = partial(
        live_share.update_shares, f"{root}/landing", f"{root}/progress", table
    )
    feed = Tables(spark, data_dir)["regional_feed"].drop("intensity")
    replay(feed, f"{root}/landing", ["download_id", "period_from"], consume)
    return table.read_or_empty()


def stream_flood_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the flood warnings, and return the daily counts per region."""
    hazards = Hazards(Tables(spark, data_dir))
    root = scratch_folder(spark, "flood-counts")
    table = flood_counts.get_count_table(spark, f"{root}/counts")
    consume = partial(
        flood_counts.update_counts,
        f"{root}/landing",
        f"{root}/progress",
        hazards.areas,
        table,
    )
    replay(
        hazards.warnings.drop("office", "name"),
        f"{root}/landing",
        ["issued", "code"],
        consume,
    )
    return table.read_or_empty().drop("batch_id")
