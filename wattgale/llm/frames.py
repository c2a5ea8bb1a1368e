"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, shiftrightunsigned, transform, xxhash64

from wattgale.sources.storage import materialise

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`. Spark would otherwise recompute it for each array element."""
    return transform(array(value), body)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting columns of the same name."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1). It is deterministic, so task retries get the same value."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup within the context, so Spark deletes each query's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialise_step(
    df: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialise an intermediate result to shared storage and delete its shuffle files, which are no longer needed."""
    with shuffles_removed(df.sparkSession):
        return materialise(df, label, options)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
