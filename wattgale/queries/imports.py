"""Queries that import raw files and summarize the resulting tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattgale.domain import SOURCES
from wattgale.functions.columns import named_aggregates, literal
from wattgale.operators import inventory, ledger
from wattgale.plans import imports
from wattgale.plans.facts import Facts
from wattgale.plans.rebuild import WarehouseRebuilder
from wattgale.plans.warehouse import Warehouse
from wattgale.queries import AS_OF
from wattgale.sources.storage import scratch_folder
from wattgale.sources.tables import Tables


def import_archive(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Import the raw files of all seven sources, and report each file's window, status and feed row count."""
    importer = imports.ArchiveImporter(spark, scratch_folder(spark, "tables"))
    importer.add(Tables(spark, data_dir)["archive_files"], now.date())
    return importer.contents().drop("path", "modified_at")


def _with_stored_rows(windows: DataFrame, before: Facts, after: Facts) -> DataFrame:
    """Add `rows_before` and `rows_after` to each window, counted from the files of two fact snapshots."""
    for column_name, facts in (("rows_before", before), ("rows_after", after)):
        with_counts = inventory.with_source_row_counts(
            windows, inventory.count_rows_per_window(facts), ["grid_id", "window_start"]
        )
        windows = with_counts.withColumnRenamed("row_count", column_name)
    return windows


def daily_import(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Import and load the files up to yesterday, then all files, and report the second run's changes per window."""
    files = Tables(spark, data_dir)["archive_files"]
    root = scratch_folder(spark, "daily-import")
    importer = imports.ArchiveImporter(spark, f"{root}/tables")
    warehouse = Warehouse(spark, f"{root}/warehouse")

    def import_and_load(input_files: DataFrame) -> Facts:
        importer.add(input_files, now.date())
        tables = Tables(
            spark,
            importer.folder,
            {"grid_regions": Tables(spark, data_dir)["grid_regions"]},
        )
        warehouse.log(tables["downloads"])
        warehouse.load(tables, now)
        return warehouse.read()

    before = import_and_load(files.filter(f"modified_at < {literal(now.date())}"))
    after = import_and_load(files)
    status_counts = named_aggregates(
        **{
            status: f"count_if(status = '{status}')"
            for status in ("imported", "quarantined")
        }
    )
    windows = (
        importer.files()
        .filter("status <> 'ignored'")
        .groupBy(*ledger.WINDOW_KEY)
        .agg(*status_counts)
    )
    report = _with_stored_rows(windows, before, after)
    return report.join(
        ledger.diff_ledgers(before.windows, after.windows), ledger.WINDOW_KEY, "left"
    ).selectExpr(
        *ledger.WINDOW_KEY,
        "imported",
        "quarantined",
        "download_id",
        "CASE action WHEN 'inserted' THEN 'added' WHEN 'replaced' THEN 'revised' ELSE 'kept' END AS action",
        "rows_before",
        "rows_after",
        "loaded_at IS NOT NULL AS loaded",
    )


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Rebuild a warehouse from the settled files, first without the megawatts source and then with it.

    Report the final state of every expected window and its row count after each run.
    """
    tables = Tables(spark, data_dir)
    root = scratch_folder(spark, "rebuild")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    rebuilder = WarehouseRebuilder(
        imports.ArchiveImporter(spark, f"{root}/tables"),
        warehouse,
        tables["grid_regions"],
    )
    rebuilder.run(tables["archive_files"], now, SOURCES.keys() - {"megawatts"})
    before = warehouse.read()
    rebuilder.run(tables["archive_files"], now)
    return _with_stored_rows(rebuilder.states.read(), before, warehouse.read()).select(
        *ledger.WINDOW_KEY,
        "window_end",
        "state",
        "file_id",
        "rows_before",
        "rows_after",
    )


def import_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the raw gust, flood area and boundary files, and report each stored item."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_folder(spark, "tables")
    imports.import_hazards(tables["hazard_files"], tables["grid_regions"], output_dir)
    return imports.summarize_imported_hazards(spark, output_dir)
