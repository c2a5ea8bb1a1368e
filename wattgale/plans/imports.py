"""Jobs that import raw files into a folder of input tables and quarantine malformed files."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattgale.functions.columns import (
    named_aggregates,
    literal,
    union_all,
    with_columns,
)
from wattgale.functions.numbers import finite
from wattgale.operators.joins import broadcast_if_small
from wattgale.session import run_in_parallel
from wattgale.sources import archive, hazard_files
from wattgale.sources.storage import (
    SnapshotTable,
    create_empty_df,
    materialise,
    scratch_scope,
)
from wattgale.sources.tables import (
    SCHEMAS,
    Tables,
    get_arrival_batches,
    columns,
    get_snapshot_table,
)

_MAX_BROADCAST_FILES = 1_000_000
_FILES_SCHEMA = (
    "file_id BIGINT, grid_id BIGINT, path STRING, modified_at TIMESTAMP_NTZ, source STRING, window_start DATE, "
    "window_end DATE, status STRING"
)


@dataclass(frozen=True)
class ArchiveFolders:
    """The folders that `archive.read_files` scans for raw files."""

    folders: Sequence[str]
    aliases: Mapping[str, str] | None = None


# Either a DataFrame with the archive_files schema, or the folders to read those files from.
type RawFiles = DataFrame | ArchiveFolders


def _sum_finite(array_expr: str) -> str:
    return f"coalesce(aggregate({array_expr}, 0D, (total, number) -> total + if({finite('number')}, number, 0)), 0)"


class ArchiveImporter:
    """Incrementally imports raw files into the downloads and feed tables in `folder`.

    Each run atomically appends one batch. The batch includes a file manifest and a copy of its quarantined files, so
    later runs skip files that have already been read. Ignored files are not opened: every run re-evaluates their
    paths and imports each one as soon as it maps to a requested window. Loads read only the batches that contain
    their pending downloads.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._arrivals = get_arrival_batches(spark, folder)

    def _read(self, name: str, schema: str) -> DataFrame:
        paths = [f"{batch}/{name}" for batch in self._arrivals.sealed().values()]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def files(self) -> DataFrame:
        """Return one row per known file with its window and latest `status`: imported, quarantined or ignored."""
        manifest = self._read("files", _FILES_SCHEMA)
        processed = manifest.filter("status <> 'ignored'")
        return processed.unionByName(
            manifest.filter("status = 'ignored'").join(
                processed, "file_id", "left_anti"
            )
        )

    def quarantined(self) -> DataFrame:
        """Return the files that could not be parsed, with their original contents."""
        return self._read("quarantine", SCHEMAS["archive_files"])

    def add(
        self,
        files: RawFiles,
        today: date,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Import unprocessed files, and return those with a new status in the same schema as `files()`.

        `only` receives all files with their windows but without their bodies, and returns the `file_id` of those to
        import; the rest are ignored for this run. Files older than the oldest pending file are not opened.
        """
        with scratch_scope(self.spark):
            pending = materialise(
                self._due(self._modified_since(files, None).drop("body"), today, only),
                "due-files",
            )
            n_pending, since = pending.selectExpr(
                "count(*)", "min(modified_at) FILTER (WHERE is_wanted)"
            ).first()
            if not n_pending and self._arrivals.current():
                return create_empty_df(self.spark, _FILES_SCHEMA)
            bodies = self._modified_since(files, since).select("file_id", "body")
            selected = broadcast_if_small(
                pending.filter("is_wanted"), _MAX_BROADCAST_FILES, n_pending
            )
            to_parse = (bodies if since else bodies.limit(0)).join(selected, "file_id")
            return self._append(
                materialise(archive.parse_files(to_parse), "parsed-files"),
                pending.filter("NOT is_wanted"),
            )

    def add_folders(
        self,
        folders: Sequence[str],
        today: date,
        aliases: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Import the files under the given folders. See `add`."""
        return self.add(ArchiveFolders(folders, aliases), today)

    def _modified_since(self, files: RawFiles, since: datetime | None) -> DataFrame:
        if isinstance(files, ArchiveFolders):
            return archive.read_files(self.spark, files.folders, files.aliases, since)
        return files.filter(f"modified_at >= {literal(since)}") if since else files

    def _due(
        self,
        listing: DataFrame,
        today: date,
        only: Callable[[DataFrame], DataFrame] | None,
    ) -> DataFrame:
        """Return the files that are new or no longer ignored, with their windows and an `is_wanted` flag."""
        candidates = archive.with_windows(listing, today)
        if only:
            candidates = candidates.join(
                only(candidates).selectExpr("file_id", "true AS is_chosen"),
                "file_id",
                "left",
            )
        flagged = with_columns(
            candidates,
            is_wanted=f"source IS NOT NULL AND {'is_chosen IS TRUE' if only else 'true'}",
        )
        known_files = self._read("files", _FILES_SCHEMA).selectExpr(
            "file_id AS known_id", "status"
        )
        is_known = F.expr(
            "file_id = known_id AND (status <> 'ignored' OR NOT is_wanted)"
        )
        return (
            flagged.drop("is_chosen")
            .join(known_files, is_known, "left_anti")
            .dropDuplicates(["file_id"])
        )

    def _append(self, parsed: DataFrame, ignored: DataFrame) -> DataFrame:
        manifest = union_all([parsed, with_columns(ignored, status="'ignored'")])
        outputs = archive.extract_tables(parsed) | {
            "files": manifest.select(*StructType.fromDDL(_FILES_SCHEMA).names),
            "quarantine": parsed.filter("status = 'quarantined'").select(
                *columns("archive_files")
            ),
        }
        with self._arrivals.next_version() as batch:
            outputs["downloads"] = with_columns(
                outputs["downloads"], arrival=str(self._arrivals.number(batch))
            )
            run_in_parallel(
                self.spark,
                (
                    partial(df.write.parquet, f"{batch}/{name}")
                    for name, df in outputs.items()
                ),
            )
        return self.spark.read.schema(_FILES_SCHEMA).parquet(f"{batch}/files")

    def contents(self) -> DataFrame:
        """Return `files()` with each file's stored `feed_rows` count and `total` of shares, wind speeds or prices."""
        tables = Tables(self.spark, self.folder)
        row_total_exprs = {
            "regional_feed": _sum_finite("generationmix.perc"),
            "weather_feed": _sum_finite("hourly.wind_speed_100m"),
            "price_feed": _sum_finite("rates.p"),
            "megawatt_feed": "0D",
        }
        row_totals = union_all(
            tables[feed].selectExpr("download_id AS file_id", f"{expr} AS part")
            for feed, expr in row_total_exprs.items()
        )
        file_totals = row_totals.groupBy("file_id").agg(
            *named_aggregates(feed_rows="count(*)", total="sum(part)")
        )
        return (
            self.files()
            .join(file_totals, "file_id", "left")
            .fillna(0, ["feed_rows", "total"])
        )


def import_hazards(files: DataFrame, regions: DataFrame, folder: str) -> DataFrame:
    """Overwrite gust_feed, flood_areas and boundaries in a folder of input tables, and return the quarantined files.

    Each table has `file_id` and `item_no` in addition to its own columns. A table keeps its existing rows if there is
    no readable file of its kind.
    """
    spark = files.sparkSession
    quarantine = SnapshotTable(
        spark, f"{folder}/quarantined_hazard_files", files.schema.toDDL()
    )
    with scratch_scope(spark):
        parsed = materialise(hazard_files.parse_files(files), "parsed-files")
        readable_kinds = {
            row.kind
            for row in parsed.filter("NOT is_quarantined")
            .select("kind")
            .distinct()
            .collect()
        }
        write_tasks = [
            partial(
                quarantine.replace,
                parsed.filter("is_quarantined").select(*files.columns),
            )
        ]
        for kind, df in hazard_files.unpack(parsed, regions).items():
            table = get_snapshot_table(spark, folder, hazard_files.TABLE_BY_KIND[kind])
            if kind in readable_kinds or not table.current():
                write_tasks.append(partial(table.replace, df))
        run_in_parallel(spark, write_tasks)
    return quarantine.read()


def summarize_imported_hazards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored site, flood area and boundary with its file, position, and the count and sum of its values."""

    def read_table(kind: str, **extra_cols: str) -> DataFrame:
        name = hazard_files.TABLE_BY_KIND[kind]
        table = SnapshotTable(
            spark, f"{folder}/{name}", f"file_id BIGINT, item_no INT, {SCHEMAS[name]}"
        )
        return with_columns(table.read(), kind=f"'{kind}'", **extra_cols)

    gusts = "array_compact(daily.wind_gusts_10m_max)"
    points = (
        "array_compact(flatten(array_compact(flatten(array_compact(coordinates)))))"
    )
    array_size = "coalesce(array_size({}), 0)".format
    coordinate_sum = _sum_finite(
        f"flatten(transform({points}, point -> slice(point, 1, 2)))"
    )
    summaries = [
        read_table("gusts", points=array_size(gusts), total=_sum_finite(gusts)),
        read_table("flood_areas", name="code"),
        read_table(
            "boundaries",
            polygons=array_size("coordinates"),
            points=array_size(points),
            total=coordinate_sum,
        ),
    ]
    metadata_cols = (
        "file_id",
        "item_no",
        "kind",
        "region_id",
        "site_id",
        "name",
        "lat",
        "lon",
    )
    return union_all(summaries).selectExpr(
        *metadata_cols, "polygons", "bigint(points) AS points", "total"
    )
