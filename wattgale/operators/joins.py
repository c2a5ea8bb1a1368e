"""Join strategy selection for joining a fact table to a smaller table."""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

# A few hundred megabytes in memory for the narrow tables that fact tables are joined to.
MAX_BROADCAST_ROWS = 4_000_000

_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def row_count(table: DataFrame) -> int:
    """Return a stored table's row count, cached per DataFrame for reuse by the join sides derived from it."""
    if table not in _row_count_cache:
        _row_count_cache[table] = table.count()
    return _row_count_cache[table]


def broadcast_if_small(
    df: DataFrame, max_rows: int | None = None, rows: int | None = None
) -> DataFrame:
    """Add a broadcast hint if `df` is within the row limit, so that the join does not shuffle the fact table.

    Spark's own threshold uses compressed size, which is a poor estimate for repetitive tables, so `df` is counted
    unless the caller passes an upper bound as `rows`. Above the limit it gets a sort-merge hint, and adaptive query
    execution handles skewed keys. `df` should be a stored table, or cheap to derive from one.
    """
    limit = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    return df.hint(
        "broadcast" if (df.count() if rows is None else rows) <= limit else "merge"
    )
