"""Jobs that run data quality checks on the facts and publish the marts for the dashboard."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wattgale.functions.columns import named_aggregates
from wattgale.operators import quality
from wattgale.plans.facts import Facts
from wattgale.plans.marts import Marts
from wattgale.session import run_in_parallel
from wattgale.sources.publishing import ReleaseStore, format_for_dashboard, write_json
from wattgale.sources.storage import materialise

log = logging.getLogger(__name__)

# Maps each published dataset to its source mart and the columns that sort its records within a grid.
_MART_DATASETS = {
    "summary": ("warehouse_summary", ()),
    "annual": ("annual_mix", ("period",)),
    "on_track": ("target_pace", ()),
    "capacity": ("capacity_gw", ("technology", "basis", "year")),
    "region_summary": ("region_summary", ("period", "region_id")),
    "region_profile": ("region_profile", ("region_id", "season", "hour_uk")),
    "region_wind": ("wind_bands", ("region_id", "band_order")),
}
DATASETS = (*_MART_DATASETS, "data_checks")


def run_all_checks(facts: Facts, now: datetime) -> DataFrame:
    """Return the result of every blocking and warning check for every grid."""
    return quality.run_checks(
        [*quality.build_blocking_checks(), *quality.build_warning_checks(now)],
        facts.prepared(),
        facts.grids,
    )


def run_and_report_checks(facts: Facts, now: datetime) -> DataFrame:
    """Materialise all check results, and log each failed check with its failure count and number of affected grids."""
    with facts.reading():
        results = materialise(run_all_checks(facts, now), "checks")
    failed_checks = quality.filter_failed_checks(results).groupBy(
        "is_blocking", "check_name"
    )
    for is_blocking, name, n_grids, n_failures in sorted(
        failed_checks.agg(count("*"), F.sum("failures")).collect()
    ):
        level, effect = (
            (logging.WARNING, "blocks the export of")
            if is_blocking
            else (logging.INFO, "warns about")
        )
        log.log(
            level,
            "check %s %s %d grid(s): %d failure(s)",
            name,
            effect,
            n_grids,
            n_failures,
        )
    return results


def publish(
    facts: Facts,
    checks: DataFrame,
    releases: ReleaseStore,
    now: datetime,
    grids: DataFrame | None = None,
) -> None:
    """Publish seven marts, the check results and the export timestamp as a new release.

    If `grids` is given, only those grids are refreshed; all others keep their records from the previous release. The
    release becomes current once all its datasets are written.
    """
    spark = releases.spark
    marts = Marts(facts, reuse=True)
    previous_release = releases.current()

    def write_dataset(
        release: str,
        name: str,
        build_df: Callable[[], DataFrame],
        sort_cols: tuple[str, ...],
    ) -> None:
        records = format_for_dashboard(
            build_df()
            if grids is None
            else build_df().join(grids, "grid_id", "left_semi")
        )
        if previous_release and grids is not None:
            previous_records = spark.read.schema(records.schema).json(
                f"{previous_release}/{name}"
            )
            records = records.unionByName(
                previous_records.join(grids, "grid_id", "left_anti")
            )
        write_json(
            records.repartition("grid_id").sortWithinPartitions("grid_id", *sort_cols),
            f"{release}/{name}",
        )

    metadata = spark.sql(
        f"SELECT '{now.isoformat(timespec='seconds')}Z' AS exported_at"
    )
    with facts.reading(), releases.next_version() as release:
        tasks = [
            partial(
                write_dataset, release, name, partial(getattr, marts, mart), sort_cols
            )
            for name, (mart, sort_cols) in _MART_DATASETS.items()
        ]
        tasks.append(
            partial(
                write_dataset, release, "data_checks", lambda: checks, ("check_name",)
            )
        )
        run_in_parallel(
            spark, [*tasks, partial(write_json, metadata, f"{release}/meta")]
        )


def check_and_publish(facts: Facts, releases: ReleaseStore, now: datetime) -> DataFrame:
    """Publish the grids that pass every blocking check, and return the quality gate results for all grids."""
    checks = run_and_report_checks(facts, now)
    gate_results = quality.quality_gate(checks)
    publish(
        facts,
        checks,
        releases,
        now,
        grids=gate_results.filter("may_export").select("grid_id"),
    )
    return gate_results


def read_published_records(releases: ReleaseStore) -> DataFrame:
    """Read the records of the current release, each with its dataset, grid_id and fields."""
    return releases.read_records(DATASETS).selectExpr(
        "*", "bigint(fields['grid_id']) AS grid_id"
    )


def summarize_release(releases: ReleaseStore) -> DataFrame:
    """Count the records and null values in the current release, per dataset and grid."""
    null_count_expr = "sum(size(fields) - size(array_compact(map_values(fields))))"
    grouped = read_published_records(releases).groupBy("dataset", "grid_id")
    return grouped.agg(
        *named_aggregates(records="count(*)", null_values=null_count_expr)
    )
