"""Data quality queries on the fact tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattgale.functions.columns import union_all
from wattgale.operators import accuracy, quality, rejections
from wattgale.plans import audit, export
from wattgale.queries import AS_OF, build_feed_facts


def blocking_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six checks that block a grid's export on failure."""
    facts = build_feed_facts(spark, data_dir)
    return quality.run_checks(
        quality.build_blocking_checks(), facts.prepared(), facts.grids
    )


def warning_checks(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the eight checks that report gaps and anomalies without blocking the export."""
    facts = build_feed_facts(spark, data_dir)
    return quality.run_checks(
        quality.build_warning_checks(now), facts.prepared(), facts.grids
    )


def quality_gate(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report which grids can be exported and which checks each grid failed."""
    return quality.quality_gate(
        export.run_and_report_checks(build_feed_facts(spark, data_dir), now)
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, missing required values and unknown codes per grid."""
    return audit.check_constraints(build_feed_facts(spark, data_dir))


def failed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows that fail the pending_loads check, with the download that cannot be loaded and the reason."""
    return build_feed_facts(spark, data_dir)["pending"]


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing half-hours detected by the two gap checks, so they can be backfilled."""
    facts = build_feed_facts(spark, data_dir)
    return quality.find_gaps(
        {name: facts[name] for name in ("national_intensity", "generation")}
    )


def incomplete_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the half-hours and hours that fail the coverage or mix-total checks."""
    return quality.find_incomplete_periods(build_feed_facts(spark, data_dir))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weather, price and gust records rejected by the loaders, per grid or site and reason."""
    facts = build_feed_facts(spark, data_dir)
    return union_all(
        [
            rejections.count_weather_rejections(facts.records("weather")),
            rejections.count_price_rejections(facts.records("prices"), facts.regions),
            rejections.gusts(facts.tables["gust_feed"]),
        ]
    )


def mix_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published national fuel shares with the shares of metered output, per year and fuel."""
    facts = build_feed_facts(spark, data_dir)
    return accuracy.reconcile_mix(
        accuracy.join_reported_and_metered_shares(
            facts["national_mix"], facts["generation"]
        )
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and error magnitude of the carbon intensity forecast per grid and month."""
    return accuracy.compute_forecast_accuracy(
        build_feed_facts(spark, data_dir)["national_intensity"]
    )
