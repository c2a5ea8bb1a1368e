"""Publish datasets as JSON Lines in atomic releases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from wattgale.functions.columns import union_all
from wattgale.sources.storage import VersionedFolder, materialise


def write_json(records: DataFrame, path: str) -> None:
    """Write records as JSON Lines, including null fields."""
    records.write.json(path, ignoreNullFields=False)


def format_for_dashboard(records: DataFrame, decimals: int = 4) -> DataFrame:
    """Round doubles and format timestamps as ISO 8601 strings.

    A timestamp column that holds only midnights is formatted as dates, because a browser would parse those values
    as local time and could display the previous day.
    """
    dtypes = dict(records.dtypes)
    if "timestamp_ntz" in dtypes.values():
        records = materialise(records, "timed-records")

    def format_iso(name: str) -> Column:
        all_midnight = records.agg(
            expr(f"bool_and({name} = CAST(date({name}) AS TIMESTAMP_NTZ))")
        ).scalar()
        iso_date = expr(f"string(date({name}))")
        iso_timestamp = expr(f"replace(string({name}), ' ', 'T')")
        return when(all_midnight, iso_date).otherwise(iso_timestamp)

    rounded_columns = {
        name: F.round(name, decimals)
        for name, dtype in dtypes.items()
        if dtype == "double"
    }
    timestamp_columns = {
        name: format_iso(name)
        for name, dtype in dtypes.items()
        if dtype == "timestamp_ntz"
    }
    return records.withColumns({**rounded_columns, **timestamp_columns})


class ReleaseStore(VersionedFolder):
    """A folder of releases, each with a subfolder of JSON Lines per dataset. Readers use the current release."""

    def dataset(self, name: str) -> str:
        """Return the path of a dataset in the current release."""
        release = self.current()
        if release is None:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return f"{release}/{name}"

    def read_records(self, names: Sequence[str]) -> DataFrame:
        """Read each published record as its `dataset` name and a `fields` string map, including explicit nulls."""
        return union_all(
            self.spark.read.text(self.dataset(name)).selectExpr(
                f"'{name}' AS dataset",
                "from_json(value, 'MAP<STRING, STRING>') AS fields",
            )
            for name in names
        )
