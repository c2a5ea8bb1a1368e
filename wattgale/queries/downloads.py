"""Queries on download history and the windows to fetch next."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattgale.domain import SOURCES
from wattgale.operators import (
    conform,
    dimensions,
    freshness,
    ledger,
    revisions,
    tariffs,
)
from wattgale.queries import AS_OF, build_feed_facts
from wattgale.sources import documents
from wattgale.sources.storage import materialise, scratch_folder
from wattgale.sources.tables import Tables


def latest_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest download for each window and the number of downloads it superseded."""
    return ledger.get_latest_downloads(Tables(spark, data_dir)["downloads"])


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all JSON documents to the landing zone, quarantine malformed ones, and count the entries in the rest."""
    root = scratch_folder(spark, "documents")
    documents.write_to_landing(Tables(spark, data_dir)["downloads"], f"{root}/landing")
    landed_documents = documents.read_landed(spark, f"{root}/landing")
    documents.quarantine(landed_documents, f"{root}/quarantine")
    return landed_documents.select(
        "download_id", "grid_id", "source", "readable", "entries"
    )


def expected_windows(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return all date windows expected for each grid's seven sources as of `now`."""
    return freshness.build_expected_windows(
        Tables(spark, data_dir)["downloads"], now.date()
    )


def stale_windows(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the windows to fetch next: never downloaded, downloaded before they settled, or due for a refresh."""
    return freshness.find_stale_windows(
        expected_windows(spark, data_dir, now), latest_downloads(spark, data_dir), now
    )


def merge_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each grid's known tariff versions with newly launched versions from its supplier's catalogue."""
    return tariffs.merge_versions(Tables(spark, data_dir)["tariff_products"])


def split_by_validity(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Split monthly price windows at tariff version boundaries so each segment can be requested separately."""
    windows = freshness.build_expected_windows(
        Tables(spark, data_dir)["downloads"], now.date(), [SOURCES["prices"]]
    )
    return tariffs.split_by_validity(windows, merge_versions(spark, data_dir))


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records added, removed and corrected between the last two downloads of each regional window."""
    tables = Tables(spark, data_dir)
    download_pairs = materialise(
        revisions.get_last_two_downloads(tables["downloads"]), "revised-windows"
    )
    return revisions.count_revision_changes(download_pairs, tables["regional_feed"])


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with generation data coverage for each local day."""
    return dimensions.compute_calendar_coverage(
        dimensions.build_calendar(spark),
        build_feed_facts(spark, data_dir)["generation"],
    )


def local_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each half-hour period in the regional feed with its local time, date key and slot."""
    return conform.get_reported_periods(Tables(spark, data_dir)["regional_feed"])
