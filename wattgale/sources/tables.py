"""The raw input tables and their declared schemas."""

from collections.abc import Collection, Mapping
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattgale.functions.columns import union_all
from wattgale.sources.storage import SnapshotTable, VersionedFolder, children

MIX_TYPE = "ARRAY<STRUCT<fuel: STRING, perc: DOUBLE>>"
REGIONAL_INTENSITY_TYPE = "STRUCT<forecast: INT, index: STRING>"
HOURLY_TYPE = (
    "STRUCT<time: ARRAY<STRING>, wind_speed_100m: ARRAY<DOUBLE>, shortwave_radiation: ARRAY<DOUBLE>, "
    "temperature_2m: ARRAY<DOUBLE>>"
)
DAILY_TYPE = "STRUCT<time: ARRAY<STRING>, wind_gusts_10m_max: ARRAY<DOUBLE>>"
RATES_TYPE = "ARRAY<STRUCT<`from`: STRING, p: DOUBLE>>"
POLYGONS_TYPE = "ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>"

SCHEMAS = {
    "downloads": (
        "download_id BIGINT, grid_id BIGINT, source STRING, window_start DATE, window_end DATE, "
        "compressed_bytes BIGINT, fetched_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, body STRING"
    ),
    "regional_feed": (
        "download_id BIGINT, grid_id BIGINT, period_from STRING, region_id BIGINT, "
        f"intensity {REGIONAL_INTENSITY_TYPE}, generationmix {MIX_TYPE}"
    ),
    "megawatt_feed": (
        "download_id BIGINT, grid_id BIGINT, period_from STRING, gas STRING, coal STRING, nuclear STRING, "
        "wind STRING, wind_emb STRING, hydro STRING, imports STRING, biomass STRING, other STRING, solar STRING, "
        "storage STRING"
    ),
    "weather_feed": f"download_id BIGINT, grid_id BIGINT, point_id BIGINT, hourly {HOURLY_TYPE}",
    "price_feed": (
        "download_id BIGINT, grid_id BIGINT, entry_no INT, product STRING, valid_from DATE, valid_to DATE, "
        f"tariff_letter STRING, rates {RATES_TYPE}"
    ),
    "tariff_products": "grid_id BIGINT, code STRING, available_from STRING, is_known BOOLEAN",
    "gust_feed": f"site_id BIGINT, region_id BIGINT, daily {DAILY_TYPE}",
    "flood_areas": "code STRING, lat DOUBLE, lon DOUBLE",
    "flood_warnings": "issued TIMESTAMP_NTZ, office STRING, code STRING, name STRING, type STRING",
    "grid_regions": (
        "region_id BIGINT, region_name STRING, country STRING, is_aggregate BOOLEAN, tariff_letter STRING, "
        "properties BIGINT, flood_coverage STRING"
    ),
    "boundaries": f"feature_no BIGINT, name STRING, coordinates {POLYGONS_TYPE}",
    "loss_events": (
        "event_id BIGINT, name STRING, start_day DATE, end_day DATE, claims DOUBLE, wind_claims DOUBLE, "
        "fits STRING, role STRING"
    ),
    "archive_files": "file_id BIGINT, grid_id BIGINT, path STRING, modified_at TIMESTAMP_NTZ, body STRING",
    "hazard_files": "file_id BIGINT, kind STRING, body STRING",
}

# Imported downloads also store the number of the batch that contains them and their feed records.
ARRIVED_DOWNLOADS_SCHEMA = f"{SCHEMAS['downloads']}, arrival INT"

# The table that holds the records of each source whose downloads have no body.
FEED_TABLES = {
    "regional": "regional_feed",
    "weather": "weather_feed",
    "prices": "price_feed",
    "megawatts": "megawatt_feed",
}


def columns(table: str) -> list[str]:
    """Return the column names of an input table."""
    return StructType.fromDDL(SCHEMAS[table]).names


def get_arrival_batches(spark: SparkSession, folder: str) -> VersionedFolder:
    """Return the versioned store of import batches for a folder of input tables."""
    return VersionedFolder(spark, f"{folder}/arrivals")


def get_snapshot_table(spark: SparkSession, folder: str, table: str) -> SnapshotTable:
    """Return an input table that imports replace in full."""
    return SnapshotTable(spark, f"{folder}/{table}", SCHEMAS[table])


class Tables:
    """A folder's input tables by name, as of this object's creation, with optional DataFrame overrides.

        <folder>/<name>.parquet              base data written by an external tool
        <folder>/<name>/version=N            a full snapshot written by an import; supersedes the base data
        <folder>/arrivals/version=N/<name>   one import's downloads and feed records; unioned with the base data

    If import batches exist, downloads have an extra `arrival` column: their batch number, or null for base data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._folder = folder
        self._frames = dict(frames or {})
        self._stored = set(children(spark, folder) if folder else ())
        self.arrivals = (
            get_arrival_batches(spark, folder).sealed()
            if "arrivals" in self._stored
            else {}
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self._folder is None:
            raise KeyError(f"no folder and no DataFrame was given for table {name}")
        if name in self._stored:
            return get_snapshot_table(self.spark, self._folder, name).read()
        dfs = (
            [self._arrived(name)]
            if self.arrivals and name in ("downloads", *FEED_TABLES.values())
            else []
        )
        if not dfs or f"{name}.parquet" in self._stored:
            dfs.append(
                self.spark.read.schema(SCHEMAS[name]).parquet(
                    f"{self._folder}/{name}.parquet"
                )
            )
        return union_all(dfs)

    def _arrived(self, name: str) -> DataFrame:
        schema = ARRIVED_DOWNLOADS_SCHEMA if name == "downloads" else SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(
            *(f"{batch_dir}/{name}" for batch_dir in self.arrivals.values())
        )

    def reopened(self) -> "Tables":
        """Return a new instance that reflects the folder's current state."""
        return Tables(self.spark, self._folder, self._frames)

    def imported_downloads(self) -> str:
        """Return a glob for the downloads folders of all existing and future imports, including uncommitted ones."""
        return f"{get_arrival_batches(self.spark, self._folder).path}/*/downloads"

    def of_arrivals(self, batch_numbers: Collection[int | None]) -> "Tables":
        """Return a copy limited to the given import batches, or `self` if none are given or any is unknown."""
        if not batch_numbers or not self.arrivals.keys() >= set(batch_numbers):
            return self
        filtered = copy(self)
        filtered.arrivals = {number: self.arrivals[number] for number in batch_numbers}
        filtered._stored = {
            name for name in self._stored if not name.endswith(".parquet")
        }
        return filtered

    def replacing(self, **frames: DataFrame) -> "Tables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        replaced = copy(self)
        replaced._frames = {**self._frames, **frames}
        return replaced
