"""Storm loss index computed from gust readings (Klawa and Ulbrich, 2003)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattgale.domain import MODEL_SETTINGS
from wattgale.functions.columns import (
    named_aggregates,
    pushdown_barrier,
    literal,
    union_all,
    with_columns,
)
from wattgale.functions.numbers import finite
from wattgale.functions.timekeys import parse_day
from wattgale.operators.conform import arrays_aligned
from wattgale.operators.joins import broadcast_if_small
from wattgale.operators.quantiles import exact_quantile

GUST_ARRAY_COLUMNS = ("daily.time", "daily.wind_gusts_10m_max")


def explode_gust_days(feed: DataFrame) -> DataFrame:
    """Explode feed rows with aligned arrays into one row per element, with its raw time and gust_ms."""
    aligned = feed.filter(arrays_aligned(GUST_ARRAY_COLUMNS))
    return aligned.selectExpr(
        "*", f"inline(arrays_zip({', '.join(GUST_ARRAY_COLUMNS)})) AS (time, gust_ms)"
    )


def parse_gust_readings(feed: DataFrame) -> DataFrame:
    """Return each site's daily readings that have a valid date and a finite gust. Duplicates are kept."""
    parsed = with_columns(
        explode_gust_days(feed).filter(finite("gust_ms")),
        day=pushdown_barrier(parse_day("time")),
    )
    return parsed.filter("day IS NOT NULL").select(
        "region_id", "site_id", "day", "gust_ms"
    )


def rejected_gusts(feed: DataFrame) -> DataFrame:
    """Return the feed rows whose time and gust arrays are null or differ in length."""
    return feed.filter(f"NOT {arrays_aligned(GUST_ARRAY_COLUMNS)}")


def compute_gust_thresholds(
    gusts: DataFrame, q: float = MODEL_SETTINGS.gust_quantile
) -> DataFrame:
    """Compute each region's damage `threshold` as the exact `q` quantile of all its readings."""
    return exact_quantile(gusts, ["region_id"], "gust_ms", q, "threshold")


def approx_gust_thresholds(
    gusts: DataFrame, q: float = MODEL_SETTINGS.gust_quantile, k: int = 8000
) -> DataFrame:
    """Estimate site and region thresholds in one pass, by building a KLL sketch per site and merging them per region.

    Sketches are randomised, so estimates vary slightly between runs. The rank error is below 3 / k with 99%
    confidence, and results are exact for groups of up to k readings.
    """
    site_sketches = gusts.groupBy("region_id", "site_id").agg(
        *named_aggregates(sketch=f"kll_sketch_agg_double(gust_ms, {k})")
    )
    region_sketches = site_sketches.groupBy("region_id").agg(
        *named_aggregates(sketch=f"kll_merge_agg_double(sketch, {k})")
    )
    return union_all(
        [
            with_columns(site_sketches, scope="'site'"),
            with_columns(region_sketches, scope="'region'"),
        ]
    ).selectExpr(
        "scope",
        "region_id",
        "site_id",
        "kll_sketch_get_n_double(sketch) AS readings",
        f"kll_sketch_get_quantile_double(sketch, {literal(q)}) AS threshold",
    )


def damaging_gusts(gusts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Join readings to their region's threshold and keep those strictly above it."""
    return gusts.join(broadcast_if_small(thresholds), "region_id").filter(
        "gust_ms > threshold"
    )


def storm_losses(
    exceedances: DataFrame,
    portfolio: DataFrame,
    powers: Sequence[float] = (MODEL_SETTINGS.damage_power,),
) -> DataFrame:
    """Compute the loss index per `power`, portfolio region and day: sum(properties * (gust / threshold - 1) ^ power)."""
    with_exposure = exceedances.filter("threshold > 0").join(
        broadcast_if_small(portfolio), "region_id"
    )
    with_power = with_columns(
        with_exposure, power=f"explode({literal(map(float, powers))})"
    )
    daily_losses = with_power.groupBy("power", "region_id", "day").agg(
        *named_aggregates(
            readings="count(*)",
            max_gust="max(gust_ms)",
            threshold="max(threshold)",
            loss="sum(properties * pow(gust_ms / threshold - 1, power))",
        )
    )
    return daily_losses.filter("loss > 0")
