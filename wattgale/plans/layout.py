"""Physical layout of the fact tables: partitioned by window year, sorted by grid and time."""

import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from wattgale.functions.columns import with_columns
from wattgale.session import MAX_OPEN_WRITERS_CONF, configured

_TIME_SORT_COLUMNS = ("period_start_utc", "hour_start_utc", "technology")
# The data compresses well: 1 MB holds up to 1M readings in Parquet, or 100K in shuffle files. Input splits and shuffle
# partitions of the default size are therefore too large for a task to buffer.
_TASK_BYTES = 16 * 2**20
_TASK_SIZE_CONF_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_CONF_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def _with_window_year(rows: DataFrame) -> DataFrame:
    return with_columns(rows, window_year="year(window_start)")


def partition_by_year_and_grid(rows: DataFrame) -> DataFrame:
    """Rebalance by year and grid so each grid-year is written to one file. Spark splits oversized partitions."""
    return _with_window_year(rows).hint("rebalance", "window_year", "grid_id")


def sort_for_write(rows: DataFrame) -> DataFrame:
    """Sort within partitions by year, grid and time. The capacity fact sorts by technology instead of time."""
    return _with_window_year(rows).sortWithinPartitions(
        "window_year", "grid_id", *(set(_TIME_SORT_COLUMNS) & set(rows.columns))
    )


def arranged(rows: DataFrame) -> DataFrame:
    """Apply `partition_by_year_and_grid`, then `sort_for_write`."""
    return sort_for_write(partition_by_year_and_grid(rows))


def _small_task_conf(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that cap partition sizes at _TASK_BYTES, preserving any lower session values."""

    def parse_bytes(size: str) -> int:
        number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
        return int(number) * 1024 ** ("", *"kmgtp").index(unit)

    return {
        key: str(min(parse_bytes(spark.conf.get(key)), _TASK_BYTES))
        for key in _TASK_SIZE_CONF_KEYS
    }


def reading(spark: SparkSession, tasks: int) -> AbstractContextManager[None]:
    """Configure Spark for aggregating and joining stored facts, with at least `tasks` initial shuffle partitions."""
    current_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return configured(
        spark,
        {
            **_small_task_conf(spark),
            _INITIAL_PARTITIONS_CONF_KEY: str(max(current_partitions, tasks)),
        },
    )


def write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Configure Spark for `write`. Enter this context once around all concurrent writes.

    Unless a task can keep one writer open per year, Spark adds another sort after the rows are unpivoted. The
    concurrent writers setting is not restored on exit, because a write planned with it in another thread needs it to run.
    """
    spark.conf.set(*MAX_OPEN_WRITERS_CONF)
    return configured(spark, _small_task_conf(spark))


def write(rows: DataFrame, folder: str) -> None:
    """Write rows as Parquet, partitioned by window year. The input must already be rebalanced and sorted."""
    _with_window_year(rows).write.parquet(folder, partitionBy="window_year")
