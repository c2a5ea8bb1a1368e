"""Insights derived from the regional and capacity marts, for all grids and regions at once.

They use the marts' rounded values to stay consistent with the figures displayed alongside them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattgale.domain import TECHNOLOGIES
from wattgale.functions.columns import named_aggregates, position_in, with_columns
from wattgale.operators.regional import WHOLE_GRID


def _filter_rankable_regions(summary: DataFrame) -> DataFrame:
    return summary.filter(
        "period = 'L12M' AND NOT is_aggregate AND clean_pct IS NOT NULL"
    )


def rank_regions(summary: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank network regions by descending clean share over the last 12 months, and flag the top and bottom `top_n`."""
    ranked_df = _filter_rankable_regions(summary).selectExpr(
        "grid_id",
        "region_id",
        "region_name",
        "clean_pct",
        "row_number() OVER (PARTITION BY grid_id ORDER BY clean_pct DESC, region_id) AS position",
        "count(*) OVER (PARTITION BY grid_id) AS entries",
    )
    return ranked_df.selectExpr(
        "* EXCEPT (entries)",
        f"position <= {top_n} AS is_top",
        f"position > entries - {top_n} AS is_bottom",
    )


def _pivot_outer_wind_bands(wind_bands: DataFrame) -> DataFrame:
    """Pivot each region's Calm and Windy bands into columns, with nulls for a missing band."""
    calm_filter = "FILTER (WHERE band = 'Calm')"
    windy_filter = "FILTER (WHERE band = 'Windy')"
    return wind_bands.groupBy("grid_id", "region_id").agg(
        *named_aggregates(
            calm_gas_pct=f"max(gas_pct) {calm_filter}",
            windy_gas_pct=f"max(gas_pct) {windy_filter}",
            calm_hours=f"max(half_hours) {calm_filter} / 2",
            windy_hours=f"max(half_hours) {windy_filter} / 2",
            calm_premium=f"int(floor((rint(100 * (max(price) {calm_filter} - max(price) {windy_filter})) + 50) / 100))",
        )
    )


def compute_band_spread(wind_bands: DataFrame) -> DataFrame:
    """Return the calm and windy gas shares and the calm price premium in whole pence, rounding halves upward."""
    return _pivot_outer_wind_bands(wind_bands).dropna(
        subset=["calm_hours", "windy_hours"]
    )


def find_profile_extremes(
    profile: DataFrame,
    peak_hours: tuple[int, int] = (16, 18),
    midday_hours: tuple[int, int] = (10, 15),
) -> DataFrame:
    """Find the cleanest, dirtiest and most expensive hour of each daily profile. Ties go to the earliest hour.

    `peak_hours` and `midday_hours` are the inclusive ranges expected to hold the worst and cleanest hours, respectively.
    """
    extremes = profile.groupBy("grid_id", "region_id", "season").agg(
        *named_aggregates(
            cleanest_hour="min_by(hour_uk, struct(-clean_pct, hour_uk))",
            dirtiest_hour="min_by(hour_uk, struct(clean_pct, hour_uk))",
            dearest_hour="min_by(hour_uk, struct(-price, hour_uk)) FILTER (WHERE price IS NOT NULL)",
        )
    )
    in_peak = "BETWEEN {} AND {}".format(*peak_hours)
    return extremes.selectExpr(
        "*",
        f"(dirtiest_hour {in_peak} AND dearest_hour {in_peak}) IS TRUE AS worst_in_peak",
        "cleanest_hour BETWEEN {} AND {} AS cleanest_at_midday".format(*midday_hours),
    )


def _find_largest_shortfall(capacity_status: DataFrame) -> DataFrame:
    shortfalls = with_columns(
        capacity_status,
        tenths="rint(shortfall_gw * 10)",
        tie_order=position_in("technology", TECHNOLOGIES),
    )
    return shortfalls.groupBy("grid_id").agg(
        *named_aggregates(
            technology="max_by(technology, struct(tenths, -tie_order))",
            shortfall_gw="max(shortfall_gw)",
            exceeds_others="max(tenths) > sum(greatest(tenths, 0)) - greatest(max(tenths), 0)",
        )
    )


def _compute_regional_gap(summary: DataFrame, north_country: str) -> DataFrame:
    regions = _filter_rankable_regions(summary).withColumn(
        "is_north", col("country") == north_country
    )
    return regions.groupBy("grid_id").agg(
        *named_aggregates(
            north_region_id="max_by(region_id, struct(clean_pct, region_id)) FILTER (WHERE is_north)",
            north_clean_pct="max(clean_pct) FILTER (WHERE is_north)",
            worst_region_id="min_by(region_id, struct(clean_pct, region_id))",
            worst_clean_pct="min(clean_pct)",
        )
    )


def compute_priority_signals(
    capacity_status: DataFrame,
    summary: DataFrame,
    wind_bands: DataFrame,
    regions: DataFrame,
    north_country: str,
    high_gas_pct: float = 10,
    min_calm_premium: int = 1,
) -> DataFrame:
    """Compute per-grid signals for three priorities: new capacity, north-south transmission and low-wind backup.

    The signals are the technology with the largest shortfall; the cleanest region in `north_country` versus the least
    clean region overall; and whether the whole grid has a high gas share and a price premium in calm periods.
    """
    whole_grid_region_id = (
        regions.filter(f"is_aggregate AND country = '{WHOLE_GRID}'")
        .agg(F.min("region_id"))
        .scalar()
    )
    calm_signals = _pivot_outer_wind_bands(
        wind_bands.filter(col("region_id") == whole_grid_region_id)
    ).selectExpr(
        "grid_id",
        f"calm_gas_pct >= {high_gas_pct} AS calm_gas_high",
        f"calm_premium >= {min_calm_premium} AS calm_dearer",
    )
    signals = _find_largest_shortfall(capacity_status).join(
        _compute_regional_gap(summary, north_country), "grid_id", "left"
    )
    return signals.join(calm_signals, "grid_id", "left").fillna(
        False, ["calm_gas_high", "calm_dearer"]
    )
