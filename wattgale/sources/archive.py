"""Parse an archive of raw publisher files into the downloads and feed tables.

Each file is one JSON document and is parsed by the task that reads it, so no shuffle is needed.
"""

import zlib
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from wattgale.domain import FUELS, SOURCES
from wattgale.functions.columns import pushdown_barrier, literal, is_in, with_columns
from wattgale.functions.json_text import NUMERIC_TEXT_TYPE, read_json
from wattgale.functions.timekeys import parse_day
from wattgale.sources import tables
from wattgale.sources.documents import DOCUMENT_SOURCES, ENVELOPE_SCHEMA

CSV_TABLES = ("flood_warnings", "grid_regions", "loss_events", "tariff_products")

# Sibling of the source folders that holds files fetched before their window had settled.
UNSETTLED_FOLDER = "_unsettled"

_PATH_PATTERN = literal(rf"\A(?:{UNSETTLED_FOLDER}/)?([^/]+)/([^/]{{10}})\.json\z")
_MEGAWATT_COLUMNS = (*FUELS, "wind_emb")

_REGION_TYPE = f"STRUCT<regionid: BIGINT, intensity: {tables.REGIONAL_INTENSITY_TYPE}, generationmix: {tables.MIX_TYPE}>"
_MEGAWATT_RECORD_TYPE = f"STRUCT<DATETIME: STRING, {', '.join(f'{name.upper()}: {NUMERIC_TEXT_TYPE}' for name in _MEGAWATT_COLUMNS)}>"
_PRICE_PART_TYPE = f"STRUCT<product: STRING, `from`: STRING, `to`: STRING, regions: MAP<STRING, {tables.RATES_TYPE}>>"

# Maps each source to its document schema and the field path of the required array.
_TOP_LEVEL_ARRAYS = {
    "national": (ENVELOPE_SCHEMA, ".data"),
    "generation": (ENVELOPE_SCHEMA, ".data"),
    "capacity": (ENVELOPE_SCHEMA, ".adequacy"),
    "regional": (
        f"data ARRAY<STRUCT<`from`: STRING, regions: ARRAY<{_REGION_TYPE}>>>",
        ".data",
    ),
    "weather": (f"ARRAY<STRUCT<hourly: {tables.HOURLY_TYPE}>>", ""),
    "prices": (f"parts ARRAY<{_PRICE_PART_TYPE}>", ".parts"),
    "megawatts": (
        f"result STRUCT<records: ARRAY<{_MEGAWATT_RECORD_TYPE}>>",
        ".result.records",
    ),
}


def read_files(
    spark: SparkSession,
    folders: Sequence[str],
    aliases: Mapping[str, str] | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Read each `[grid=<id>/]<source>/<window start>*.json` file under `folders` as a row of archive_files.

    Files outside a `grid=` folder default to grid 1. A rewritten file gets a new id. `aliases` maps folder
    names to source names. Files modified before `since` (UTC) are not opened.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    files = reader.load(list(folders))
    with_metadata = (
        files.filter(col("modificationTime") >= since.replace(tzinfo=UTC))
        if since
        else files
    ).selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        r"coalesce(try_cast(regexp_extract(path, '/grid=([0-9]+)/') AS BIGINT), 1) AS grid_id",
        f"if(split_part(path, '/', -3) = '{UNSETTLED_FOLDER}', '{UNSETTLED_FOLDER}/', '') AS prefix",
        "split_part(path, '/', -2) AS source",
        "left(split_part(path, '/', -1), 10) AS day",
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01') AS modified_at",
        "string(content) AS body",
    )
    normalized = (
        with_metadata.replace(dict(aliases), subset=["source"])
        if aliases
        else with_metadata
    )
    path_expr = "concat(prefix, source, '/', day, '.json')"
    return with_columns(normalized, path=path_expr).select(
        *tables.columns("archive_files")
    )


def with_windows(files: DataFrame, today: date) -> DataFrame:
    """Add source, window_start and window_end from each file's path; null unless it is a valid window up to `today`."""
    end_cases = []
    for source in SOURCES.values():
        origin = literal(source.origin)
        step = f"INTERVAL {source.step}"
        max_start = literal(max(source.origin, today))
        valid_starts = (
            f"sequence({origin}, {max_start}, {step})"
            if source.step
            else f"array({origin})"
        )
        end_expr = f"start + {step}" if source.step else "date(modified_at)"
        end_cases.append(
            f"WHEN named = '{source.name}' AND array_contains({valid_starts}, start) THEN {end_expr}"
        )
    path_parts = with_columns(
        files,
        named=f"regexp_extract(path, {_PATH_PATTERN}, 1)",
        day=f"regexp_extract(path, {_PATH_PATTERN}, 2)",
    )
    with_bounds = path_parts.selectExpr(
        "*",
        f"{parse_day('day')} AS start",
        f"CASE {' '.join(end_cases)} END AS window_end",
    )
    validated = with_columns(
        with_bounds,
        source="nvl2(window_end, named, NULL)",
        window_start="nvl2(window_end, start, NULL)",
    )
    return validated.select(*files.columns, "source", "window_start", "window_end")


def _compressed_size(body: Column) -> Column:
    def compute_gzip_sizes(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [
                len(zlib.compress(payload.as_py() or b"", 1, wbits=31))
                for payload in bodies
            ],
            pa.int64(),
        )

    return arrow_udf(compute_gzip_sizes, "BIGINT")(body.cast("BINARY"))


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file once and set its `status` to quarantined or imported.

    Expects the rows of `with_windows` that have a window. A file is quarantined unless it is a single valid JSON
    document containing its source's required array. Records of the four feed sources go into a column named after
    the source; only quarantined files and document sources keep their body.
    """
    array_exprs = {
        source: f"if(source = '{source}', ({read_json('body', schema)}){field_path}, NULL)"
        for source, (schema, field_path) in _TOP_LEVEL_ARRAYS.items()
    }
    # Keep only the array size for document sources, since they are stored whole and parsed at load time.
    array_exprs |= {
        source: f"array_size({array_exprs[source]})" for source in DOCUMENT_SOURCES
    }
    fields = ", ".join(f"{expr} AS {source}" for source, expr in array_exprs.items())
    with_size = files.withColumn("compressed_bytes", _compressed_size(col("body")))
    parsed = with_columns(
        with_size, lists=pushdown_barrier(f"struct({fields})")
    ).selectExpr("* EXCEPT (lists)", "lists.*")
    has_array = " OR ".join(f"{source} IS NOT NULL" for source in array_exprs)
    status_expr = f"if({has_array}, 'imported', 'quarantined')"
    body_expr = (
        f"if(status = 'quarantined' OR {is_in('source', DOCUMENT_SOURCES)}, body, NULL)"
    )
    return with_columns(with_columns(parsed, status=status_expr), body=body_expr).drop(
        *DOCUMENT_SOURCES
    )


def extract_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """Build the downloads table and the four feed tables from the imported rows of `parse_files`.

    Only array elements that are JSON objects become records.
    """
    files = with_columns(parsed.filter("status = 'imported'"), download_id="file_id")

    def explode_non_null(df: DataFrame, array_expr: str) -> DataFrame:
        return df.selectExpr(
            "*", f"posexplode({array_expr}) AS (position, item)"
        ).filter("item IS NOT NULL")

    periods = files.selectExpr(
        "download_id", "grid_id", "inline(regional) AS (period_from, regions)"
    )
    tariff_entries = f"""flatten(transform(prices, part -> transform(map_entries(coalesce(part.regions, map())),
        entry -> struct(part.product AS product, {parse_day("part.from")} AS valid_from,
                        {parse_day("part.to")} AS valid_to, entry.key AS tariff_letter, entry.value AS rates))))"""
    megawatt_exprs = (f"item.{name.upper()} AS {name}" for name in _MEGAWATT_COLUMNS)
    output_tables = {
        "downloads": with_columns(
            files, fetched_at="modified_at", loaded_at="CAST(NULL AS TIMESTAMP_NTZ)"
        ),
        "regional_feed": explode_non_null(periods, "regions").selectExpr(
            "*", "item.*", "item.regionid AS region_id"
        ),
        "weather_feed": explode_non_null(files, "weather").selectExpr(
            "*", "item.*", "bigint(position + 1) AS point_id"
        ),
        "price_feed": explode_non_null(files, tariff_entries).selectExpr(
            "*", "item.*", "position + 1 AS entry_no"
        ),
        "megawatt_feed": explode_non_null(files, "megawatts").selectExpr(
            "*", "item.DATETIME AS period_from", *megawatt_exprs
        ),
    }
    return {
        name: df.select(*tables.columns(name)) for name, df in output_tables.items()
    }


def read_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read one of CSV_TABLES from files with a header and columns in schema order. A malformed file fails the job."""
    return spark.read.csv(
        path,
        tables.SCHEMAS[table],
        header=True,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
    )
