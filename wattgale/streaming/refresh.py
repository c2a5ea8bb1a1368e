"""Incrementally refresh the warehouse from a stream of downloads."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, raise_error, when

from wattgale.domain import SOURCES
from wattgale.operators.inventory import count_rows_per_window, with_source_row_counts
from wattgale.plans.facts import Facts
from wattgale.plans.warehouse import Warehouse
from wattgale.sources.storage import scratch_folder, scratch_scope
from wattgale.sources.tables import Tables
from wattgale.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    read_file_stream,
)


def _is_complete(committed: Collection[int]) -> Column:
    """Return a predicate for downloads with all records available. It raises if their import may still be writing."""
    arrival = col("arrival")
    error = raise_error(
        format_string(
            "import %d has not finished; refresh again after an import has", arrival
        )
    )
    return when(arrival > max(committed, default=0), error).otherwise(
        arrival.isNull() | arrival.isin(*committed)
    )


def refresh_warehouse(
    landing: str,
    checkpoint: str,
    tables: Tables,
    warehouse: Warehouse,
    now: datetime,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Log and load the downloads that have landed since the last call. Their feed records must be in `tables`.

    To stream the imports into those tables, pass `tables.imported_downloads()` as `landing`. Each imported download
    records its import batch, so a micro-batch reads only those batches' feed files. Downloads from an uncommitted
    import are skipped once a later import commits. Until then they fail the stream, which is safe to rerun.

    There is no watermark, because revisions are corrections and must be applied however late. The ledger is the only
    state and is written once per micro-batch. It ignores downloads that are not newer than the recorded one, which
    also makes micro-batch retries idempotent.
    """
    spark = warehouse.spark

    def load_batch(batch: DataFrame, _: int) -> None:
        inputs = tables.reopened()
        # Materialise the batch so each fact reads only its own columns and source, with adaptive query execution.
        with scratch_scope(spark):
            folder = f"{scratch_folder(spark, 'arrivals')}/rows"
            batch.filter(
                col("source").isin(*SOURCES) & _is_complete(inputs.arrivals)
            ).write.parquet(folder)
            warehouse.log_and_load(
                inputs.replacing(
                    downloads=spark.read.schema(batch.schema).parquet(folder)
                ),
                now,
            )

    process_available_batches(
        read_file_stream(spark, "downloads", landing, files_per_batch),
        checkpoint,
        load_batch,
    )


def build_window_report(facts: Facts) -> DataFrame:
    """Return each window's latest download, a `loaded` flag and its stored `row_count` (null if not loaded)."""
    window_counts = with_source_row_counts(
        facts.windows, count_rows_per_window(facts), by=["grid_id", "window_start"]
    )
    return window_counts.selectExpr(
        "grid_id",
        "source",
        "window_start",
        "download_id",
        "loaded_at IS NOT NULL AS loaded",
        "if(loaded_at IS NOT NULL, row_count, NULL) AS row_count",
    )
