"""Run an electricity warehouse or loss model job."""

import argparse
import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wattgale.domain import SOURCES
from wattgale.functions.columns import literal, union_all
from wattgale.operators import accuracy, freshness, inventory, quality
from wattgale.plans import daily, export, imports
from wattgale.plans.hazards import Hazards, HazardStore
from wattgale.plans.loss_model import LossModel
from wattgale.plans.rebuild import WarehouseRebuilder
from wattgale.plans.region_map import publish_map
from wattgale.plans.risk_release import publish_model
from wattgale.plans.warehouse import Warehouse
from wattgale.session import create_session
from wattgale.sources import archive, hazard_files
from wattgale.sources.publishing import ReleaseStore, write_json
from wattgale.sources.storage import materialise
from wattgale.sources.tables import Tables, get_snapshot_table
from wattgale.streaming.refresh import refresh_warehouse

# Exit code for a job that completed but whose results need manual review.
EXIT_NEEDS_ATTENTION = 3

_MAX_DISPLAY_ROWS = 40


def _write_report(df: DataFrame, args: argparse.Namespace, root: str) -> DataFrame:
    """Write the full report as JSON Lines, print its path, and return the materialised DataFrame.

    The output goes under `root` unless `--report` is set. Reports of up to `_MAX_DISPLAY_ROWS` rows are also displayed.
    """
    df = materialise(df, "report")
    report_name = (
        f"{args.command}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
    )
    output_path = args.report or f"{root}/reports/{report_name}"
    row_count = df.count()
    write_json(df, output_path)
    if row_count <= _MAX_DISPLAY_ROWS:
        df.orderBy(*df.columns).show(row_count, truncate=False)
    print(f"{row_count} rows written to {output_path}")
    return df


def _exit_code(success: bool) -> int:
    return 0 if success else EXIT_NEEDS_ATTENTION


def _parse_archive_folders(args: argparse.Namespace) -> imports.ArchiveFolders:
    return imports.ArchiveFolders(
        args.archive, dict(pair.split("=") for pair in args.alias)
    )


def import_archive(spark: SparkSession, args: argparse.Namespace) -> int:
    """Import new and revised raw JSON files from the archive folders into the downloads and feed tables."""
    report_df = imports.ArchiveImporter(spark, args.tables).add(
        _parse_archive_folders(args), args.now.date()
    )
    return _exit_code(
        _write_report(report_df, args, args.tables)
        .filter("status <> 'imported'")
        .isEmpty()
    )


def import_hazards(spark: SparkSession, args: argparse.Namespace) -> int:
    """Overwrite the gust, flood area and boundary tables from raw JSON files."""
    files = hazard_files.read_files(spark, args.files)
    regions_df = Tables(spark, args.tables)["grid_regions"]
    quarantined_df = imports.import_hazards(files, regions_df, args.tables)
    return _exit_code(
        _write_report(quarantined_df.drop("body"), args, args.tables).isEmpty()
    )


def import_table(spark: SparkSession, args: argparse.Namespace) -> int:
    """Overwrite an input table from CSV files."""
    get_snapshot_table(spark, args.tables, args.table).replace(
        archive.read_csv(spark, args.table, args.files)
    )
    return 0


def backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill settled windows, one source at a time."""
    daily.backfill(
        Tables(spark, args.tables), Warehouse(spark, args.warehouse), args.now
    )
    return 0


def rebuild(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild a lost warehouse from the archive's settled files, and list the windows to refetch."""
    importer = imports.ArchiveImporter(spark, args.tables)
    warehouse = Warehouse(spark, args.warehouse)
    rebuilder = WarehouseRebuilder(
        importer, warehouse, Tables(spark, args.tables)["grid_regions"]
    )
    rebuilder.run(_parse_archive_folders(args), args.now, args.sources)
    return _exit_code(
        _write_report(rebuilder.to_fetch.read(), args, args.warehouse)
        .filter("state = 'broken'")
        .isEmpty()
    )


def run_daily(spark: SparkSession, args: argparse.Namespace) -> int:
    """Log and load downloads, run the data-quality checks, and publish the grids that pass."""
    warehouse = Warehouse(spark, args.warehouse)
    releases = ReleaseStore(spark, args.publish)
    report_df = daily.run_daily(
        Tables(spark, args.tables), warehouse, releases, args.now
    )
    return _exit_code(
        _write_report(report_df, args, args.warehouse).filter("NOT exported").isEmpty()
    )


def load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Log and load downloads without running data-quality checks or publishing."""
    facts = daily.bring_up_to_date(
        Tables(spark, args.tables), Warehouse(spark, args.warehouse), args.now
    )
    _write_report(
        inventory.build_load_report(facts.row_counts, facts.windows),
        args,
        args.warehouse,
    )
    return _exit_code(facts["pending"].isEmpty())


def refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Incrementally load the downloads imported, or added to a landing folder, since the last refresh."""
    tables = Tables(spark, args.tables)
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.set_up(tables)
    landing = args.landing or tables.imported_downloads()
    refresh_warehouse(
        landing, f"{args.warehouse}/stream_progress", tables, warehouse, args.now
    )
    return _exit_code(warehouse.read()["pending"].isEmpty())


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the data-quality checks on the stored fact tables."""
    gate_df = quality.quality_gate(
        export.run_and_report_checks(Warehouse(spark, args.warehouse).read(), args.now)
    )
    return _exit_code(
        _write_report(gate_df, args, args.warehouse).filter("NOT may_export").isEmpty()
    )


def reconcile(spark: SparkSession, args: argparse.Namespace) -> int:
    """Reconcile the reported national fuel shares against metered generation."""
    facts = Warehouse(spark, args.warehouse).read()
    joined_df = accuracy.join_reported_and_metered_shares(
        facts["national_mix"], facts["generation"]
    )
    _write_report(accuracy.reconcile_mix(joined_df), args, args.warehouse)
    return 0


def score_forecasts(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compute monthly error metrics for the carbon intensity forecast."""
    intensity_df = Warehouse(spark, args.warehouse).read()["national_intensity"]
    _write_report(
        accuracy.compute_forecast_accuracy(intensity_df), args, args.warehouse
    )
    return 0


def publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the data-quality checks and publish the marts for the grids that pass."""
    gate_df = export.check_and_publish(
        Warehouse(spark, args.warehouse).read(),
        ReleaseStore(spark, args.publish),
        args.now,
    )
    return _exit_code(
        _write_report(gate_df, args, args.warehouse).filter("NOT may_export").isEmpty()
    )


def status(spark: SparkSession, args: argparse.Namespace) -> int:
    """Report window and fact row counts per grid and source."""
    facts = Warehouse(spark, args.warehouse).read()
    _write_report(
        inventory.summarize_warehouse_status(facts.row_counts, facts.windows),
        args,
        args.warehouse,
    )
    return 0


def plan_fetch(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the windows that are missing, unsettled or expired."""
    ledger_table = Warehouse(spark, args.warehouse).ledger
    ledger_df = ledger_table.read_or_empty() if args.grids else ledger_table.read()
    new_grids_df = spark.sql(
        f"SELECT explode(CAST({literal(args.grids)} AS ARRAY<BIGINT>)) AS grid_id"
    )
    expected_windows_df = freshness.build_expected_windows(
        union_all([ledger_df, new_grids_df]), args.now.date()
    )
    _write_report(
        freshness.find_stale_windows(expected_windows_df, ledger_df, args.now),
        args,
        args.warehouse,
    )
    return 0


def compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact the fact tables to drop superseded rows, and print the folders that are no longer needed."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.compact()
    print(*warehouse.unused_folders(), sep="\n")
    return 0


def ingest_hazards(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest gusts, flood areas with their assigned regions, warnings and the portfolio for the loss model."""
    store = HazardStore(Tables(spark, args.tables), args.hazards)
    store.ingest()
    _write_report(store.contents(), args, args.hazards)
    return 0


def run_loss_model(spark: SparkSession, args: argparse.Namespace) -> int:
    """Calibrate the loss model on the stored hazards, and publish its results with the price study."""
    model = LossModel(HazardStore(Tables(spark, args.tables), args.hazards), reuse=True)
    publish_model(
        model,
        Warehouse(spark, args.warehouse).read(),
        ReleaseStore(spark, args.publish),
        args.now.date(),
    )
    return _exit_code(model.calibration.is_valid)


def draw_map(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish simplified region outlines."""
    publish_map(
        Hazards(Tables(spark, args.tables)).rings, ReleaseStore(spark, args.publish)
    )
    return 0


def _parse_utc(text: str) -> datetime:
    timestamp = (
        datetime.now(UTC).replace(microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


_OPTIONS = {
    "archive": {
        "required": True,
        "nargs": "+",
        "help": "folders of [grid=<id>/]<source>/<window start>.json files",
    },
    "alias": {
        "nargs": "+",
        "default": [],
        "metavar": "FOLDER=SOURCE",
        "help": "folders not named after their source",
    },
    "table": {"required": True, "choices": archive.CSV_TABLES},
    "files": {"required": True, "help": "raw file, or folder of them"},
    "tables": {"required": True, "help": "folder of input tables"},
    "sources": {
        "nargs": "+",
        "choices": SOURCES,
        "default": list(SOURCES),
        "help": "the sources to restore now",
    },
    "landing": {
        "help": "folder where Parquet files of new downloads arrive; by default the imports are followed"
    },
    "warehouse": {"required": True, "help": "root of the warehouse"},
    "hazards": {"required": True, "help": "root of the stored hazards"},
    "publish": {"required": True, "help": "folder of published releases"},
    "grids": {
        "nargs": "+",
        "type": int,
        "default": [],
        "help": "grids to plan for besides those in the ledger",
    },
    "now": {
        "type": _parse_utc,
        "default": "now",
        "help": "ISO time to take as the present; UTC unless it has an offset",
    },
    "report": {
        "help": "new folder for the report as JSON Lines; by default one under reports/"
    },
}
_COMMANDS = {
    "import": (import_archive, "archive alias tables now report"),
    "import-hazards": (import_hazards, "files tables report"),
    "import-table": (import_table, "table files tables"),
    "backfill": (backfill, "tables warehouse now"),
    "rebuild": (rebuild, "archive alias sources tables warehouse now report"),
    "daily": (run_daily, "tables warehouse publish now report"),
    "load": (load, "tables warehouse now report"),
    "refresh": (refresh, "landing tables warehouse now"),
    "check": (check, "warehouse now report"),
    "reconcile": (reconcile, "warehouse report"),
    "score-forecasts": (score_forecasts, "warehouse report"),
    "publish": (publish, "warehouse publish now report"),
    "status": (status, "warehouse report"),
    "plan-fetch": (plan_fetch, "warehouse grids now report"),
    "compact": (compact, "warehouse"),
    "ingest-hazards": (ingest_hazards, "tables hazards report"),
    "loss-model": (run_loss_model, "tables hazards warehouse publish now"),
    "map": (draw_map, "tables publish"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattgale", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command in `argv`, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattgale").setLevel(logging.INFO)
    return args.job(spark or create_session(), args)
