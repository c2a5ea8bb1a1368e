"""Test helpers for building small inputs and comparing results."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattgale.queries import sql
from wattgale.sources.publishing import ReleaseStore
from wattgale.sources.tables import SCHEMAS

day = date.fromisoformat
parse_ts = datetime.fromisoformat


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts (missing keys become null). `schema` is DDL or an input table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions (all columns by default) as sorted tuples, nulls first."""
    rows = (tuple(row) for row in df.selectExpr(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files so that any job that reads one fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    for path in original_contents:
        path.write_bytes(b"not Parquet")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def published(releases: ReleaseStore, dataset: str) -> list[dict]:
    """Read a dataset's records from the current release without using Spark."""
    files = Path(releases.dataset(dataset)).glob("*.json")
    return [
        json.loads(line)
        for path in files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql.build_statement(query_name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and comparing floats to nine digits."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if name in float_columns:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name}: {actual_row} != {expected_row}")
