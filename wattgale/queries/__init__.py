"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write data use scratch storage and return the result of reading it back.
"""

from datetime import datetime

from pyspark.sql import SparkSession

from wattgale.plans.facts import FeedFacts
from wattgale.sources.tables import Tables

# Default as-of timestamp (UTC) for queries, fixed so that results are reproducible.
AS_OF = datetime(2026, 9, 18, 6, 0)


def build_feed_facts(spark: SparkSession, data_dir: str) -> FeedFacts:
    """Build facts from the latest download of each window in `data_dir`."""
    return FeedFacts.of_latest(Tables(spark, data_dir))
