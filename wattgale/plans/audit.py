"""Constraint validation report for the feeds and the fact tables derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattgale.domain import SOURCES
from wattgale.operators.constraints import (
    CAPACITY_KEY,
    build_constraint_report,
    count_violations_per_grid,
    count_duplicate_keys,
    with_is_unknown,
)
from wattgale.plans.facts import FeedFacts

# Whether a violation of each rule blocks a load. Non-blocking rules flag bad data that loaders drop, quarantine or keep.
RULES = {
    "source_allowed": False,
    "region_filled": False,
    "region_allowed": False,
    "letter_allowed": False,
    "price_filled": False,
    "generation_key": False,
    "weather_key": False,
    "capacity_key": True,
}


def check_constraints(facts: FeedFacts) -> DataFrame:
    """Count unknown codes, missing values and duplicate keys in the current downloads, per grid and rule."""
    sources = facts.windows.withColumn("is_unknown", ~col("source").isin(*SOURCES))
    regional = with_is_unknown(facts.records("regional"), "region_id", facts.regions)
    prices = with_is_unknown(facts.records("prices"), "tariff_letter", facts.regions)
    violation_counts = [
        count_violations_per_grid(sources, source_allowed="count_if(is_unknown)"),
        count_violations_per_grid(
            regional,
            region_filled="count_if(region_id IS NULL)",
            region_allowed="count_if(is_unknown)",
        ),
        count_violations_per_grid(
            prices,
            letter_allowed="count_if(is_unknown)",
            price_filled="sum(array_size(filter(rates.p, p -> (abs(p) < double('inf')) IS NOT TRUE)))",
        ),
        count_duplicate_keys(
            facts["generation"], "generation_key", ["period_start_utc", "fuel_id"]
        ),
        count_duplicate_keys(
            facts["weather"], "weather_key", ["hour_start_utc", "point_id"]
        ),
        count_duplicate_keys(facts["capacity"], "capacity_key", CAPACITY_KEY),
    ]
    return build_constraint_report(violation_counts, RULES, facts.grids)
