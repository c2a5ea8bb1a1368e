"""Queries on the generation, region and capacity marts, and the insights derived from them."""

from pyspark.sql import DataFrame, SparkSession

from wattgale.operators import capacity, insights, progress
from wattgale.plans.marts import Marts
from wattgale.queries import build_feed_facts
from wattgale.session import run_in_parallel


def _build_marts(spark: SparkSession, data_dir: str) -> Marts:
    return Marts(build_feed_facts(spark, data_dir))


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each grid's data coverage: time range, fact row count and download count."""
    return _build_marts(spark, data_dir).warehouse_summary


def annual_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid's generation by fuel and its clean share, per year and for the last two 12-month periods."""
    return _build_marts(spark, data_dir).annual_mix


def target_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each grid's clean share is rising fast enough to meet its target."""
    return _build_marts(spark, data_dir).target_pace


def glide_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required clean share and the share projected at the current pace for each year up to the target."""
    return progress.build_glide_path(target_pace(spark, data_dir))


def share_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid's clean share timeline, with one row per year from the start of its history to the target."""
    marts = _build_marts(spark, data_dir)
    return progress.build_share_timeline(marts.annual_mix, marts.latest_periods)


def fuel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the seven fuel groups by their share of generation in each period."""
    return progress.rank_fuel_groups(annual_mix(spark, data_dir))


def fuel_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each fuel group's share in its first, peak and latest full year."""
    marts = _build_marts(spark, data_dir)
    return progress.summarize_fuel_transition(marts.annual_mix, marts.latest_periods)


def reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges used by the regional marts: each calendar year and the last 12 months."""
    return _build_marts(spark, data_dir).reporting_periods


def region_intensity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by mean carbon intensity in each reporting period."""
    return _build_marts(spark, data_dir).region_intensity_rank


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's intensity, rank, mean fuel shares and clean share per reporting period."""
    return _build_marts(spark, data_dir).region_summary


def region_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank network regions by clean share over the last 12 months, flagging the top and bottom three."""
    return insights.rank_regions(_build_marts(spark, data_dir).recent_region_summary)


def region_share_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aligned time series of the annual clean share of each region and its grid."""
    marts = _build_marts(spark, data_dir)
    summary_df, annual_mix_df = run_in_parallel(
        spark, [lambda: marts.region_summary, lambda: marts.annual_mix]
    )
    return progress.build_region_share_series(
        summary_df, annual_mix_df, marts.latest_periods
    )


def area_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean half-hourly price for each country and the whole grid over the last 12 months."""
    return _build_marts(spark, data_dir).area_prices


def region_half_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's half-hourly clean share, gas share, price and wind over the last 12 months."""
    return _build_marts(spark, data_dir).region_half_hour


def region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's daily profile: mean clean share, gas share and price by local hour and season."""
    return _build_marts(spark, data_dir).region_profile


def profile_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's cleanest, dirtiest and most expensive hour, and whether they fit the usual daily pattern."""
    return insights.find_profile_extremes(region_profile(spark, data_dir))


def wind_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate half-hourly clean share, gas share and price by wind band (calm, breezy or windy)."""
    return _build_marts(spark, data_dir).wind_bands


def band_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much higher gas share and price are in the calm band than in the windy band."""
    return insights.compute_band_spread(wind_bands(spark, data_dir))


def capacity_gw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installed, projected and target capacity in gigawatts."""
    return _build_marts(spark, data_dir).capacity_gw


def capacity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each technology's outlook against its target, flagging the one furthest behind."""
    return capacity.compute_capacity_status(capacity_gw(spark, data_dir))


def capacity_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each technology's historical build rate with the rate required to meet its target."""
    return capacity.compute_capacity_pace(capacity_gw(spark, data_dir))


def priority_signals(
    spark: SparkSession, data_dir: str, north: str = "Norvale"
) -> DataFrame:
    """Compute capacity, regional and wind metrics for each grid's priorities. `north` names its northern country."""
    marts = _build_marts(spark, data_dir)
    status = capacity.compute_capacity_status(marts.capacity_gw)
    return insights.compute_priority_signals(
        status,
        marts.recent_region_summary,
        marts.wind_bands,
        marts.facts.regions,
        north,
    )
