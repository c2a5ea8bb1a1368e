"""Regional marts: carbon intensity, fuel mix and price by region, hour, season and wind speed.

`shares` is the regional mix with one column per fuel (`conform.regional_shares`). Full-history marts aggregate the
facts to daily grain before joining to the reporting periods. Half-hourly joins to the periods include the month in
the join key.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from wattgale.domain import (
    CALENDAR_LAST_DAY,
    CLEAN_FUELS,
    FUEL_IDS,
    FUELS,
    LOCAL_TIMEZONE,
    SOURCES,
)
from wattgale.functions.columns import named_aggregates, with_columns
from wattgale.functions.numbers import TOLERANCE, round_half_away
from wattgale.functions.timekeys import (
    date_key,
    epoch_seconds,
    key_to_date,
    season,
    with_local_keys,
)
from wattgale.operators.conform import REGION_PERIOD_KEY
from wattgale.operators.joins import broadcast_if_small, row_count

WHOLE_GRID = "ALL"
_REPORTED_FUELS = [fuel for fuel in FUELS if fuel != "storage"]
# A reporting period overlaps at most this many calendar months.
_MONTHS_PER_PERIOD = 13
_SUMMARY_KEY = ["grid_id", "period", "region_id"]
_DAY_KEY = ["grid_id", "date_key", "region_id"]
# Non-nullable, so joining on it does not push an IS NOT NULL filter into a scan that other marts could reuse.
_WEEK = f"coalesce(hour DIV {7 * 24 * 3600}, 0)"
_MEAN_PRICE = "double(sum(price_p_kwh)) / count(*)"
# Unweighted means over half-hours, so the shares are means of ratios.
_PLAIN_MEANS = {
    "clean_pct": round_half_away("avg(clean_pct)", 1),
    "gas_pct": round_half_away("avg(gas_pct)", 1),
    "price": round_half_away("avg(price)", 2),
}


def reporting_periods(
    intensity: DataFrame,
    timezone: str = LOCAL_TIMEZONE,
    start_date: date = SOURCES["regional"].origin,
    end_date: date = CALENDAR_LAST_DAY,
) -> DataFrame:
    """Return inclusive date key ranges for each calendar year from `start_date` and for the last 12 months (L12M).

    Periods run up to each grid's latest day of regional data.
    """
    latest = intensity.groupBy("grid_id").agg(
        *named_aggregates(period_start_utc="max(period_start_utc)")
    )
    bounds = with_columns(
        with_local_keys(latest, timezone),
        trailing_key=date_key("add_months(date(period_start_local), -12) + 1"),
        end_key=f"least(date_key, {end_date:%Y%m%d})",
    )
    years_expr = f"""transform(sequence({start_date.year}, {end_date.year}), year -> struct(
        string(year) AS period,
        greatest(year * 10000 + 101, {start_date:%Y%m%d}) AS from_key,
        least(year * 10000 + 1231, end_key) AS to_key))"""
    l12m_expr = "struct('L12M' AS period, trailing_key AS from_key, date_key AS to_key)"
    return bounds.selectExpr(
        "grid_id", f"inline(array_append({years_expr}, {l12m_expr}))"
    ).filter("from_key <= to_key")


def _join_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each row to every period of its grid that contains its date_key, using an equi-join on grid and month."""
    months_expr = "explode(filter(sequence(from_key DIV 100, to_key DIV 100), month -> month % 100 BETWEEN 1 AND 12))"
    months = broadcast_if_small(
        with_columns(periods, month=months_expr),
        rows=_MONTHS_PER_PERIOD * row_count(periods),
    )
    joined = with_columns(df, month="date_key DIV 100").join(
        months, ["grid_id", "month"]
    )
    return joined.filter("date_key BETWEEN from_key AND to_key")


def _filter_last_12_months(df: DataFrame, periods: DataFrame) -> DataFrame:
    return _join_periods(df, periods.filter("period = 'L12M'"))


def filter_recent_windows(ledger: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the windows that overlap their grid's L12M period, with a one-day margin for the time zone offset."""
    overlaps = f"window_start <= {key_to_date('to_key')} + 1 AND window_end >= {key_to_date('from_key')}"
    return (
        ledger.join(periods.filter("period = 'L12M'"), "grid_id")
        .filter(overlaps)
        .selectExpr(*ledger.columns)
    )


def _aggregate_daily(df: DataFrame, share_exprs: Mapping[str, str]) -> DataFrame:
    agg_exprs = {
        f"{fuel}_{agg}": f"{agg}({expr})"
        for fuel, expr in share_exprs.items()
        for agg in ("sum", "count")
    }
    return df.groupBy(*_DAY_KEY).agg(*named_aggregates(**agg_exprs))


def daily_shares(shares: DataFrame) -> DataFrame:
    """Compute the sum and count of each fuel's shares per grid, local day and region."""
    return _aggregate_daily(shares, {fuel: fuel for fuel in FUELS})


def compute_daily_shares_from_mix(mix: DataFrame) -> DataFrame:
    """Compute `daily_shares` directly from the regional_mix fact, without first pivoting to one row per half-hour."""
    return _aggregate_daily(
        mix,
        {
            fuel: f"if(fuel_id = {fuel_id}, double(share_pct), NULL)"
            for fuel, fuel_id in FUEL_IDS.items()
        },
    )


def region_intensity_rank(
    intensity: DataFrame, periods: DataFrame, regions: DataFrame
) -> DataFrame:
    """Rank regions by mean intensity in each period and compute their share of low-intensity half-hours.

    Aggregate regions are ranked separately.
    """
    daily_totals = intensity.groupBy(*_DAY_KEY).agg(
        *named_aggregates(
            periods="count(*)",
            total="sum(intensity)",
            low="count_if(intensity_index IN ('very low', 'low'))",
        )
    )
    means = (
        _join_periods(daily_totals, periods)
        .groupBy(*_SUMMARY_KEY)
        .agg(
            *named_aggregates(
                periods="sum(periods)", mean="sum(total) / sum(periods)", low="sum(low)"
            )
        )
    )
    return means.join(regions, "region_id").selectExpr(
        *_SUMMARY_KEY,
        "is_aggregate",
        "periods",
        f"{round_half_away('mean', 1)} AS avg_intensity",
        f"{round_half_away('low / periods', 4)} AS low_share",
        "rank() OVER (PARTITION BY grid_id, period, is_aggregate ORDER BY mean) AS greenest_rank",
    )


def region_summary(
    ranked: DataFrame,
    daily_totals: DataFrame,
    periods: DataFrame,
    regions: DataFrame,
    clean_fuels: Sequence[str] = CLEAN_FUELS,
) -> DataFrame:
    """Enrich `region_intensity_rank` with each fuel's mean share and the clean share of domestic generation.

    `daily_totals` is the output of `daily_shares`. Each fuel is averaged over the half-hours that report it. The clean
    share is a ratio of those means, and is null if any of them is null.
    """
    grouped = _join_periods(daily_totals, periods).groupBy(*_SUMMARY_KEY)
    means = grouped.agg(
        *named_aggregates(
            **{
                fuel: f"try_divide(sum({fuel}_sum), sum({fuel}_count))"
                for fuel in FUELS
            }
        )
    )
    clean_pct_expr = f"100 * ({' + '.join(clean_fuels)}) / if(abs(100 - imports) > {TOLERANCE}, 100 - imports, NULL)"
    enriched = ranked.join(
        regions.select("region_id", "region_name", "country"), "region_id"
    )
    return enriched.join(means, _SUMMARY_KEY, "left").selectExpr(
        *_SUMMARY_KEY,
        "region_name",
        "country",
        *(column for column in ranked.columns if column not in _SUMMARY_KEY),
        *(f"{round_half_away(fuel, 1)} AS {fuel}_pct" for fuel in _REPORTED_FUELS),
        f"{round_half_away(clean_pct_expr, 1)} AS clean_pct",
    )


def _areas(regions: DataFrame) -> DataFrame:
    """Map each region to the areas its price rolls up to: its country and the whole grid."""
    return regions.selectExpr(
        "region_id", f"explode(array_distinct(array(country, '{WHOLE_GRID}'))) AS area"
    )


def area_prices(prices: DataFrame, periods: DataFrame, regions: DataFrame) -> DataFrame:
    """Average regional prices for each country and for the whole grid, per half-hour of the last 12 months."""
    areas = broadcast_if_small(_areas(regions), rows=2 * row_count(regions))
    joined = _filter_last_12_months(prices, periods).join(areas, "region_id")
    return joined.groupBy("grid_id", "period_start_utc", "area").agg(
        *named_aggregates(regions="count(*)", price=_MEAN_PRICE)
    )


def _get_region_prices(prices: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each network region's own price and each aggregate region's area price, in one pass over `prices`."""
    identity_mapping = regions.filter("NOT is_aggregate").selectExpr(
        "region_id", "region_id AS shown_as"
    )
    aggregate_regions = regions.filter("is_aggregate").selectExpr(
        "country AS area", "region_id AS shown_as"
    )
    region_mapping = identity_mapping.unionByName(
        _areas(regions).join(aggregate_regions, "area").drop("area")
    )
    region_mapping = broadcast_if_small(region_mapping, rows=row_count(regions) ** 2)
    mapped_prices = with_columns(
        prices.join(region_mapping, "region_id"), region_id="shown_as"
    )
    return mapped_prices.groupBy(*REGION_PERIOD_KEY).agg(
        *named_aggregates(price=_MEAN_PRICE)
    )


def _collect_wind_by_week(weather: DataFrame) -> DataFrame:
    """Build a `wind` map from hour to mean wind speed for each grid and week.

    Joining on the week keeps its half-hourly rows in one partition, so they compress well and downstream averages
    benefit from partial aggregation before the shuffle. Joining on the hour would spread them across partitions.
    """
    by_hour = with_columns(weather, hour=epoch_seconds("hour_start_utc")).groupBy(
        "hour", "grid_id"
    )
    means = by_hour.agg(
        *named_aggregates(
            speed="try_divide(double(sum(wind_speed_100m)), count(wind_speed_100m))"
        )
    )
    by_week = with_columns(means.filter("hour IS NOT NULL"), week=_WEEK).groupBy(
        "week", "grid_id"
    )
    return by_week.agg(
        *named_aggregates(wind="map_from_entries(collect_list(struct(hour, speed)))")
    )


def region_half_hour(
    shares: DataFrame,
    prices: DataFrame,
    weather: DataFrame,
    periods: DataFrame,
    regions: DataFrame,
    clean_fuels: Sequence[str] = CLEAN_FUELS,
) -> DataFrame:
    """Return clean share, gas share, price and wind speed per region and half-hour of the last 12 months.

    Shares are relative to domestic generation. A missing fuel counts as 0, and half-hours with 100% imports are
    dropped. Wind speed is the hourly mean over all the grid's weather points. `prices` and `weather` may be
    pre-filtered to roughly the last 12 months.
    """
    recent_shares = _filter_last_12_months(shares, periods)
    region_prices = _get_region_prices(prices, regions)
    known_regions = broadcast_if_small(regions, rows=row_count(regions))
    mix = (
        recent_shares.join(known_regions, "region_id", "left_semi")
        .fillna(0, list(FUELS))
        .filter("imports < 100")
    )
    domestic_shares = mix.selectExpr(
        *REGION_PERIOD_KEY,
        "date_key",
        "half_hour",
        f"100 * ({' + '.join(clean_fuels)}) / (100 - imports) AS clean_pct",
        "100 * gas / (100 - imports) AS gas_pct",
    )
    with_prices = domestic_shares.join(region_prices, REGION_PERIOD_KEY, "left")
    hour_expr = f"floor({epoch_seconds('period_start_utc')} / 3600) * 3600"
    with_week = with_columns(with_columns(with_prices, hour=hour_expr), week=_WEEK)
    return with_week.join(
        _collect_wind_by_week(weather), ["week", "grid_id"], "left"
    ).selectExpr(
        "grid_id",
        "period_start_utc",
        "region_id",
        f"{season('date_key DIV 100 % 100')} AS season",
        "half_hour",
        "clean_pct",
        "gas_pct",
        "price",
        f"try_element_at(wind, {hour_expr}) AS wind_speed_100m",
    )


def region_profile(half_hours: DataFrame) -> DataFrame:
    """Build the daily profile: mean shares and price by region and local hour, for each season and for 'All year'."""
    with_hour = with_columns(
        half_hours,
        season="explode(array(season, 'All year'))",
        hour_uk="int(half_hour DIV 2)",
    )
    return with_hour.groupBy("grid_id", "region_id", "season", "hour_uk").agg(
        *named_aggregates(**_PLAIN_MEANS)
    )


def wind_bands(
    half_hours: DataFrame, calm_below: float = 4, windy_from: float = 10
) -> DataFrame:
    """Compute mean shares, mean price and share of time per region and wind band (Calm, Breezy or Windy)."""
    banded = half_hours.filter("wind_speed_100m IS NOT NULL").selectExpr(
        "*",
        f"1 + int(wind_speed_100m >= {calm_below}) + int(wind_speed_100m >= {windy_from}) AS band_order",
    )
    bands = banded.groupBy("grid_id", "region_id", "band_order").agg(
        *named_aggregates(half_hours="count(*)", **_PLAIN_MEANS)
    )
    return with_columns(
        bands, in_all_bands="sum(half_hours) OVER (PARTITION BY grid_id, region_id)"
    ).selectExpr(
        "grid_id",
        "region_id",
        "band_order",
        "elt(band_order, 'Calm', 'Breezy', 'Windy') AS band",
        "half_hours",
        f"{round_half_away('half_hours / in_all_bands', 4)} AS share_of_time",
        *_PLAIN_MEANS,
    )
