"""Daily flood warning counts per region, updated incrementally as warnings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wattgale.functions.columns import named_aggregates
from wattgale.operators import floods
from wattgale.sources.storage import SnapshotTable
from wattgale.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    read_file_stream,
)

# batch_id is the last micro-batch that updated the row.
_SCHEMA = "region_id BIGINT, day DATE, warnings BIGINT, severe BIGINT, last_issued TIMESTAMP_NTZ, batch_id BIGINT"


def get_count_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the daily counts table. It is tied to one checkpoint: use a new table with a new checkpoint."""
    return SnapshotTable(spark, path, _SCHEMA)


def merge_batch_counts(
    stored_counts: DataFrame, batch_counts: DataFrame, batch_id: int
) -> DataFrame:
    """Idempotently add a micro-batch's counts to the stored counts, skipping rows that already include the batch."""
    key_columns = ["region_id", "day"]
    new_counts = batch_counts.join(
        stored_counts.filter(col("batch_id") >= batch_id), key_columns, "left_anti"
    )
    grouped = stored_counts.unionByName(
        new_counts.withColumn("batch_id", lit(batch_id))
    ).groupBy(*key_columns)
    return grouped.agg(
        *named_aggregates(
            warnings="sum(warnings)",
            severe="sum(severe)",
            last_issued="max(last_issued)",
        ),
        F.max("batch_id").alias("batch_id"),
    )


def update_counts(
    landing: str,
    checkpoint: str,
    areas: DataFrame,
    table: SnapshotTable,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Update `table` with the warnings that have landed since the last call. Late data is never dropped.

    The table holds the state. Each micro-batch uses the batch operator, which aggregates by area code before joining.
    A streaming aggregation would have to join first, causing skew: a busy area's warnings would all go to one task.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.replace(
            merge_batch_counts(
                table.read_or_empty(),
                floods.count_daily_warnings(batch, areas),
                batch_id,
            )
        )

    warnings = read_file_stream(table.spark, "flood_warnings", landing, files_per_batch)
    process_available_batches(
        warnings.select("issued", "code", "type"), checkpoint, upsert
    )
