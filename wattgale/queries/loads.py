"""Queries that load one fact table into a new warehouse and return its stored rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattgale.domain import FACTS
from wattgale.operators import capacity
from wattgale.plans.warehouse import Warehouse
from wattgale.queries import AS_OF, build_feed_facts
from wattgale.sources.storage import scratch_folder
from wattgale.sources.tables import Tables


def _load_fact(spark: SparkSession, data_dir: str, fact: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"), facts=[fact])
    downloads = tables["downloads"].filter(col("source") == FACTS[fact].source)
    warehouse.log_and_load(tables.replacing(downloads=downloads), AS_OF)
    return warehouse.read()[fact].drop("window_start")


def load_national_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load national forecast and actual carbon intensity per half-hour."""
    return _load_fact(spark, data_dir, "national_intensity")


def load_national_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load national fuel shares per half-hour."""
    return _load_fact(spark, data_dir, "national_mix")


def load_regional_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load estimated carbon intensity per region and half-hour."""
    return _load_fact(spark, data_dir, "regional_intensity")


def load_regional_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fuel shares per region and half-hour. This is the largest fact table."""
    return _load_fact(spark, data_dir, "regional_mix")


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load wind, radiation and temperature per weather point and hour."""
    return _load_fact(spark, data_dir, "weather")


def load_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load generation in megawatts per half-hour and fuel."""
    return _load_fact(spark, data_dir, "generation")


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prices per region and half-hour, using the tariff version on sale at the time."""
    return _load_fact(spark, data_dir, "prices")


def load_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load actual, outlook and target capacity in megawatts per technology."""
    return _load_fact(spark, data_dir, "capacity")


def melt_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the capacity scenarios used by `load_capacity` to one row per record and year."""
    return capacity.melt_capacity(
        build_feed_facts(spark, data_dir).parse_documents("capacity")
    ).drop("window_start")
