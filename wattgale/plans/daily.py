"""The daily job and its initial backfill."""

from datetime import datetime

from pyspark.sql import DataFrame

from wattgale.domain import SOURCES
from wattgale.functions.columns import named_aggregates
from wattgale.operators.freshness import is_settled
from wattgale.plans import export
from wattgale.plans.facts import Facts
from wattgale.plans.warehouse import Warehouse
from wattgale.sources.publishing import ReleaseStore
from wattgale.sources.tables import Tables


def bring_up_to_date(tables: Tables, warehouse: Warehouse, now: datetime) -> Facts:
    """Set up the warehouse, log the downloads, load the pending windows and return the stored facts."""
    warehouse.set_up(tables)
    warehouse.log(tables["downloads"])
    warehouse.load(tables, now)
    return warehouse.read()


def backfill(tables: Tables, warehouse: Warehouse, now: datetime) -> None:
    """Load settled history one source at a time, so that a restart skips completed sources.

    Settled windows are never fetched again. Loading them separately from the provisional windows, which the daily job
    handles, means that most of the warehouse never contains superseded rows and can be read without a join.
    """
    warehouse.set_up(tables)
    warehouse.log(tables["downloads"])
    for source in SOURCES:
        warehouse.load(tables, now, only=f"source = '{source}' AND {is_settled()}")


def run_daily(
    tables: Tables, warehouse: Warehouse, releases: ReleaseStore, now: datetime
) -> DataFrame:
    """Update the warehouse, run the quality checks on the stored facts and publish the grids that pass.

    Safe to rerun: a second run resumes from the ledger. Returns a report with one row per grid, computed from the
    stored and published data.
    """
    facts = bring_up_to_date(tables, warehouse, now)
    gate_results = export.check_and_publish(facts, releases, now)

    window_counts = facts.windows.groupBy("grid_id").agg(
        *named_aggregates(windows="count(*)")
    )
    row_counts = facts.row_counts.groupBy("grid_id").agg(
        *named_aggregates(fact_rows="sum(row_count)")
    )
    kpi_exprs = {
        name: f"max(double(fields['{name}'])) FILTER (WHERE dataset = 'on_track')"
        for name in ("clean_l12m", "projected_pct")
    }
    published = (
        export.read_published_records(releases)
        .groupBy("grid_id")
        .agg(*named_aggregates(records="count(*)", **kpi_exprs))
    )
    report = (
        window_counts.join(gate_results, "grid_id")
        .join(row_counts, "grid_id", "left")
        .join(published, "grid_id", "left")
    )
    return report.selectExpr(
        "grid_id",
        "windows",
        "coalesce(fact_rows, 0) AS fact_rows",
        "blocking_failed",
        "warnings",
        "may_export AS exported",
        "if(may_export, coalesce(records, 0), 0) AS exported_records",
        "clean_l12m",
        "projected_pct",
    )
