"""Queries on how wind and storms affect electricity prices."""

from pyspark.sql import DataFrame, SparkSession

from wattgale.operators import price_wind
from wattgale.queries import build_feed_facts
from wattgale.queries.losses import loss_model
from wattgale.session import run_in_parallel


def daily_price_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily mean price with daily mean wind speed."""
    facts = build_feed_facts(spark, data_dir)
    return price_wind.join_daily_price_wind(facts["prices"], facts["weather"])


def relative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's price relative to the monthly average."""
    return price_wind.with_relative_price(daily_price_wind(spark, data_dir))


def _build_storm_day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    tasks = [
        lambda: relative_price(spark, data_dir),
        lambda: loss_model(spark, data_dir).damaging_gusts,
    ]
    return price_wind.flag_storm_days(*run_in_parallel(spark, tasks))


def storm_day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days in the study, flagging those with damaging gusts in at least three regions."""
    return _build_storm_day_flags(spark, data_dir).select(
        "grid_id", "day", "damaged_regions", "is_storm"
    )


def wind_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price, absolute and relative to the monthly average, per decile of daily wind speed."""
    return price_wind.wind_deciles(relative_price(spark, data_dir))


def price_wind_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the price premium on calm days and the discount on windy and stormy days."""
    return price_wind.price_wind_summary(_build_storm_day_flags(spark, data_dir))
