"""Queries that run lifecycle operations on a new warehouse and report the resulting state."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattgale.domain import SOURCES
from wattgale.functions.columns import named_aggregates, union_all
from wattgale.operators import inventory, ledger
from wattgale.plans import catalog, daily, export
from wattgale.plans.facts import FeedFacts
from wattgale.plans.warehouse import Warehouse
from wattgale.queries import AS_OF
from wattgale.sources.publishing import ReleaseStore
from wattgale.sources.storage import materialise, scratch_folder
from wattgale.sources.tables import Tables


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run warehouse setup twice, and return the row counts of its 13 tables."""
    tables = Tables(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.set_up(tables)
    warehouse.set_up(tables)
    return union_all(
        df.agg(*named_aggregates(table_name=f"'{name}'", row_count="count(*)"))
        for name, df in warehouse.stored_tables().items()
    )


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a ledger with the loaded downloads, upsert the pending ones, and report the changes per window."""
    downloads = Tables(spark, data_dir)["downloads"]
    warehouse = _create_scratch_warehouse(spark)
    warehouse.ledger.replace(
        ledger.get_latest_downloads(downloads.filter("loaded_at IS NOT NULL")).drop(
            "superseded"
        )
    )
    before = warehouse.ledger.read()
    warehouse.log(downloads.filter("loaded_at IS NULL"))
    return ledger.diff_ledgers(before, warehouse.ledger.read())


def warehouse_load(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Load all seven feeds, and report row counts and failed windows per grid and fact table."""
    tables = Tables(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.log(tables["downloads"])
    warehouse.load(tables, now)
    facts = warehouse.read()
    return inventory.build_load_report(facts.row_counts, facts.windows)


def incremental_load(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build a warehouse from the loaded downloads, load the pending ones, and compare each window's rows."""
    tables = Tables(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.log(tables["downloads"].filter("loaded_at IS NOT NULL"))
    warehouse.load(tables, now)
    before = warehouse.read()

    pending_downloads = tables["downloads"].filter("loaded_at IS NULL")
    warehouse.log(pending_downloads)
    warehouse.load(tables.replacing(downloads=pending_downloads), now)
    after = warehouse.read()
    return inventory.build_reload_report(
        ledger.diff_ledgers(before.windows, after.windows), before, after
    )


def resume_load(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Simulate a load interrupted between the two regional fact tables, then resume from the persisted state."""
    tables = Tables(spark, data_dir)
    interrupted = _create_scratch_warehouse(spark)
    interrupted.log(tables["downloads"])
    interrupted.load(tables, now, only="source IN ('national', 'generation')")
    interrupted.begin_load(tables, only="source = 'regional'").write(
        ["regional_intensity"]
    )

    restarted = Warehouse(spark, interrupted.root)
    pending_at_stop = ledger.summarize_ledger(restarted.ledger.read()).selectExpr(
        "grid_id", "source", "not_loaded AS at_stop"
    )
    restarted.load(tables, now)
    facts = restarted.read()
    final_status = inventory.summarize_warehouse_status(
        inventory.count_rows_per_window(facts),
        ledger.filter_by_sources(facts.windows, *SOURCES),
    )
    return final_status.join(pending_at_stop, ["grid_id", "source"]).selectExpr(
        "grid_id",
        "source",
        "windows",
        "at_stop AS pending_at_stop",
        "not_loaded AS pending_at_end",
        "fact_rows AS row_count",
    )


def compact_warehouse(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Load in two batches, compact, and report current row counts plus stored row and file counts before and after."""
    tables = Tables(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    for predicate in ("loaded_at IS NOT NULL", "loaded_at IS NULL"):
        warehouse.log(tables["downloads"].filter(predicate))
        warehouse.load(tables, now)
    before = warehouse.footprint()
    warehouse.compact()
    facts = warehouse.read()
    report = inventory.build_load_report(
        inventory.count_rows_per_window(facts), facts.windows
    )
    for suffix, footprint in (("before", before), ("after", warehouse.footprint())):
        column_renames = {name: f"{name}_{suffix}" for name in ("stored_rows", "files")}
        report = report.join(
            footprint.withColumnsRenamed(column_renames), ["grid_id", "fact"], "left"
        )
    return report.fillna(0)


def export_marts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Publish marts and checks for all grids, bypassing the quality gate, and count the exported records and nulls."""
    warehouse = _create_scratch_warehouse(spark)
    releases = ReleaseStore(spark, scratch_folder(spark, "published"))
    facts = daily.bring_up_to_date(Tables(spark, data_dir), warehouse, now)
    export.publish(facts, export.run_all_checks(facts, now), releases, now)
    return export.summarize_release(releases)


def daily_run(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Run the daily job on a new warehouse, and report loads, failures and published output per grid."""
    releases = ReleaseStore(spark, scratch_folder(spark, "published"))
    return daily.run_daily(
        Tables(spark, data_dir), _create_scratch_warehouse(spark), releases, now
    )


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and pending windows, and the fact row count of the loaded downloads, per grid and source."""
    tables = Tables(spark, data_dir)
    loaded = FeedFacts.of_latest(
        tables.replacing(downloads=tables["downloads"].filter("loaded_at IS NOT NULL"))
    )
    return inventory.summarize_warehouse_status(
        loaded.row_counts, ledger.get_latest_downloads(tables["downloads"])
    )


def warehouse_views(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Load a warehouse, register its SQL views, and count rows per grid in nine marts, the checks and the gate."""
    warehouse = _create_scratch_warehouse(spark)
    facts = daily.bring_up_to_date(Tables(spark, data_dir), warehouse, now)
    mart_names = [name for name in catalog.MART_VIEWS if name != "area_prices"]
    catalog.register_views(warehouse, now, mart_names)
    with facts.reading():
        return materialise(catalog.summarize_views(spark, mart_names), "view-contents")
