"""Parse raw gust, flood area and GeoJSON boundary documents into their input tables."""

from pyspark.sql import DataFrame, SparkSession

from wattgale.functions.columns import pushdown_barrier, with_columns
from wattgale.functions.json_text import read_json, read_variant
from wattgale.sources.tables import DAILY_TYPE, POLYGONS_TYPE

# Target table for each kind of document.
TABLE_BY_KIND = {
    "gusts": "gust_feed",
    "flood_areas": "flood_areas",
    "boundaries": "boundaries",
}

_FEATURE_TYPE = "STRUCT<properties: STRUCT<Name: STRING>, geometry: STRUCT<type: STRING, coordinates: VARIANT>>"
_ITEM_ARRAYS = {
    "gusts": (f"ARRAY<STRUCT<site_id: BIGINT, daily: {DAILY_TYPE}>>", ""),
    "flood_areas": (
        "items ARRAY<STRUCT<notation: STRING, lat: DOUBLE, long: DOUBLE>>",
        ".items",
    ),
    "boundaries": (f"features ARRAY<{_FEATURE_TYPE}>", ".features"),
}


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `<kind>/<name>` file under `folder` as a hazard_files row with an extra `path` column."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.selectExpr(
        "xxhash64(path) AS file_id",
        "split_part(path, '/', -2) AS kind",
        "path",
        "string(content) AS body",
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file's items into a column named after its kind, or set `is_quarantined` if it has no valid array.

    Only quarantined files keep their body.
    """
    arrays_sql = ", ".join(
        f"if(kind = '{kind}', ({read_json('body', schema)}){field_path}, NULL) AS {kind}"
        for kind, (schema, field_path) in _ITEM_ARRAYS.items()
    )
    df = with_columns(
        files, lists=pushdown_barrier(f"struct({arrays_sql})")
    ).selectExpr("* EXCEPT (lists)", "lists.*")
    flagged = with_columns(
        df, is_quarantined=" AND ".join(f"{kind} IS NULL" for kind in _ITEM_ARRAYS)
    )
    return with_columns(flagged, body="if(is_quarantined, body, NULL)")


def unpack(parsed: DataFrame, regions: DataFrame) -> dict[str, DataFrame]:
    """Explode parsed files into a table per kind, with one row per object item, starting with `file_id` and `item_no`.

    Sites in a gust document are matched by position to the network regions sorted by id. Extra sites are dropped.
    """

    def explode_items(kind: str) -> DataFrame:
        exploded = parsed.selectExpr(
            "file_id", f"posexplode({kind}) AS (position, item)"
        ).filter("item IS NOT NULL")
        return exploded.selectExpr("file_id", "position + 1 AS item_no", "item.*")

    region_ids = (
        regions.filter("NOT is_aggregate")
        .selectExpr("sort_array(collect_list(region_id))")
        .scalar()
    )
    sites = with_columns(
        explode_items("gusts").withColumn("network", region_ids),
        region_id="get(network, item_no - 1)",
    )
    polygons = f"""CASE geometry.type WHEN 'MultiPolygon' THEN {read_variant("geometry.coordinates", POLYGONS_TYPE)}
        WHEN 'Polygon' THEN array({read_variant("geometry.coordinates", "ARRAY<ARRAY<ARRAY<DOUBLE>>>")}) END"""
    key_columns = ("file_id", "item_no")
    return {
        "gusts": sites.filter("region_id IS NOT NULL").select(
            *key_columns, "site_id", "region_id", "daily"
        ),
        "flood_areas": explode_items("flood_areas").selectExpr(
            *key_columns, "notation AS code", "lat", "long AS lon"
        ),
        "boundaries": explode_items("boundaries").selectExpr(
            *key_columns,
            "bigint(item_no) AS feature_no",
            "properties.Name AS name",
            f"{polygons} AS coordinates",
        ),
    }
