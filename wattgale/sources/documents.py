"""Schemas, validation, landing and quarantine for the JSON documents in the downloads' `body` column."""

from pyspark.sql import DataFrame, SparkSession

from wattgale.functions.columns import pushdown_barrier, is_in, with_columns
from wattgale.functions.json_text import NUMERIC_TEXT_TYPE, SKIPPED_TYPE, read_json

# Capacity records are read as maps, because their keys change between editions.
_RECORDS_TYPE = f"ARRAY<MAP<STRING, {NUMERIC_TEXT_TYPE}>>"
_INTENSITY_FIELD = "intensity: STRUCT<forecast: INT, actual: INT, index: STRING>"
_MIX_FIELD = "generationmix: ARRAY<STRUCT<fuel: STRING, perc: DECIMAL(4,1)>>"
_SCHEMAS = {
    "national": f"data ARRAY<STRUCT<`from`: STRING, {_INTENSITY_FIELD}>>",
    "generation": f"data ARRAY<STRUCT<`from`: STRING, {_MIX_FIELD}>>",
    "capacity": f"fes MAP<STRING, {_RECORDS_TYPE}>, adequacy {_RECORDS_TYPE}",
}

DOCUMENT_SOURCES = tuple(_SCHEMAS)

# Matches the arrays of every document type, regardless of their element types.
ENVELOPE_SCHEMA = f"data ARRAY<{SKIPPED_TYPE}>, fes MAP<STRING, ARRAY<{SKIPPED_TYPE}>>, adequacy ARRAY<{SKIPPED_TYPE}>"

_LANDED_SCHEMA = "download_id BIGINT, grid_id BIGINT, body STRING, source STRING"


def is_valid_json_sql() -> str:
    """Return a SQL predicate that checks `body` is exactly one complete, valid JSON object. It is never null."""
    return f"({read_json('body', 'STRUCT<>')} IS NOT NULL)"


def parsed(downloads: DataFrame, source: str) -> DataFrame:
    """Replace `body` in one source's downloads with a typed `document` column, which is null if parsing fails."""
    return with_columns(
        downloads, document=pushdown_barrier(read_json("body", _SCHEMAS[source]))
    ).drop("body")


def write_to_landing(downloads: DataFrame, landing: str) -> None:
    """Append the raw documents in `downloads` to the landing folder, partitioned by source.

    Each Parquet file holds many documents, to avoid the small files problem at scale.
    """
    documents = downloads.filter(is_in("source", DOCUMENT_SOURCES)).select(
        "download_id", "grid_id", "body", "source"
    )
    documents.write.parquet(landing, mode="append", partitionBy="source")


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """Read the landed documents, adding a `readable` flag and a total `entries` count (null if parsing fails)."""
    size_sql = "coalesce(array_size({}), 0L)".format
    fes_count = size_sql("flatten(array_compact(map_values(outline.fes)))")
    entry_count = f"if(source = 'capacity', {fes_count} + {size_sql('outline.adequacy')}, {size_sql('outline.data')})"
    documents = spark.read.schema(_LANDED_SCHEMA).parquet(landing)
    return with_columns(
        documents, outline=pushdown_barrier(read_json("body", ENVELOPE_SCHEMA))
    ).selectExpr(
        *documents.columns,
        "outline IS NOT NULL AS readable",
        f"if(outline IS NULL, NULL, {entry_count}) AS entries",
    )


def quarantine(documents: DataFrame, folder: str) -> None:
    """Copy the `read_landed` rows with invalid JSON to `folder`, partitioned by source, for manual review."""
    write_to_landing(documents.filter(f"NOT {is_valid_json_sql()}"), folder)
