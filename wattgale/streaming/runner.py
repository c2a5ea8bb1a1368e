"""Run file streams over all available data, and backfill them from stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from wattgale.sources.tables import ARRIVED_DOWNLOADS_SCHEMA, SCHEMAS

FILES_PER_BATCH = 10_000


def read_file_stream(
    spark: SparkSession, table: str, landing: str, files_per_batch: int
) -> DataFrame:
    """Stream an input table from the Parquet files in a landing folder. Downloads keep their `arrival` column."""
    schema = ARRIVED_DOWNLOADS_SCHEMA if table == "downloads" else SCHEMAS[table]
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def process_available_batches(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Pass all new data since `checkpoint` to `handler` in numbered micro-batches, then stop.

    The last micro-batch is reprocessed after a failure, so `handler` must be idempotent.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    landing: str,
    hash_columns: Sequence[str],
    consume: Callable[[], None],
    num_buckets: int = 3,
) -> None:
    """Backfill a stream from a stored table: append `df` to `landing` bucket by bucket, calling `consume` after each.

    Rows are bucketed by a hash of `hash_columns`, so they arrive out of event-time order. Each call to `consume`
    restarts the stream from its checkpoint.
    """
    bucket = pmod(xxhash64(*hash_columns), lit(num_buckets))
    for bucket_id in range(num_buckets):
        df.filter(bucket == bucket_id).write.parquet(landing, mode="append")
        consume()
