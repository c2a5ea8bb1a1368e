"""Queries that prepare the loss model's inputs: gusts, flood areas and region boundaries."""

from pyspark.sql import DataFrame, SparkSession

from wattgale.operators import floods, storms
from wattgale.plans.hazards import Hazards, HazardStore
from wattgale.plans.region_map import publish_map
from wattgale.sources.publishing import ReleaseStore
from wattgale.sources.storage import scratch_folder
from wattgale.sources.tables import Tables


def _build_hazards(spark: SparkSession, data_dir: str) -> Hazards:
    return Hazards(Tables(spark, data_dir))


def load_gusts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the maximum gust per site and day, and return the stored rows."""
    store = HazardStore(Tables(spark, data_dir), scratch_folder(spark, "hazards"))
    store.ingest_gusts()
    return store.gusts


def hazard_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest gusts, flood areas with their regions, warnings and the portfolio, and summarize the stored data."""
    store = HazardStore(Tables(spark, data_dir), scratch_folder(spark, "hazards"))
    store.ingest()
    return store.contents()


def gust_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact damage threshold for each region, including those outside the portfolio."""
    return storms.compute_gust_thresholds(_build_hazards(spark, data_dir).gusts)


def approx_gust_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the damage threshold for each site and region in a single pass over the gusts."""
    return storms.approx_gust_thresholds(_build_hazards(spark, data_dir).gusts)


def boundary_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polygon rings of the region boundaries, with their region, area and bounding box."""
    return _build_hazards(spark, data_dir).rings.drop("xs", "ys")


def assign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flood area's centre in grid metres and its containing region, falling back to the nearest."""
    return _build_hazards(spark, data_dir).place_areas().drop("lat", "lon")


def resolve_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each area code in the warnings to a region, falling back to the issuing team for retired codes."""
    hazards = _build_hazards(spark, data_dir)
    return floods.resolve_regions(hazards.warnings, hazards.areas)


def generalise_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish simplified region boundaries for the map, and return their vertices."""
    return publish_map(
        _build_hazards(spark, data_dir).rings,
        ReleaseStore(spark, scratch_folder(spark, "map")),
    )
