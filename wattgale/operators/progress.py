"""Annual generation mix per grid, and progress towards the clean-power target.

Only `latest_periods` and `annual_mix` scan the generation fact table. The rest work on a few rows per grid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattgale.domain import CLEAN_FUELS, FUEL_IDS, TARGET, Target
from wattgale.functions.columns import (
    named_aggregates,
    is_in,
    position_in,
    with_columns,
)
from wattgale.functions.numbers import round_half_away
from wattgale.operators.joins import broadcast_if_small

# The fuels included in each reported share. Imports are excluded because they are not generated in the grid.
FUEL_GROUPS = {
    "wind": ("wind",),
    "solar": ("solar",),
    "nuclear": ("nuclear",),
    "other_clean": ("hydro", "biomass"),
    "gas": ("gas",),
    "coal": ("coal",),
    "other": ("other", "storage"),
}
# Tie-break order for groups with equal shares.
_RANKING_ORDER = ("wind", "gas", "nuclear", "other_clean", "solar", "coal", "other")

_PERIOD_YEAR = "try_cast(period AS INT)"
# The midpoint of the last 12 months, as a fractional year.
_L12M_MIDPOINT = "year(last_period_utc) + (month(last_period_utc) - 1) / 12 - 0.5D + day(last_period_utc) / 365"


def latest_periods(generation: DataFrame) -> DataFrame:
    """Return each grid's earliest and latest half-hour as first_period_utc and last_period_utc."""
    time_aggs = named_aggregates(
        first_period_utc="min(period_start_utc)",
        last_period_utc="max(period_start_utc)",
    )
    return generation.groupBy("grid_id").agg(*time_aggs)


def annual_mix(
    generation: DataFrame, latest: DataFrame, clean_fuels: Sequence[str] = CLEAN_FUELS
) -> DataFrame:
    """Aggregate generation and fuel shares per local year, the last 12 months (L12M) and the previous 12 (P12M).

    Fuels are summed per half-hour before the half-hours are exploded into their overlapping periods. A fuel group
    with no rows has a null share.
    """
    groups = {**FUEL_GROUPS, "clean": clean_fuels}
    predicates = {
        group: is_in("fuel_id", (FUEL_IDS[fuel] for fuel in fuels))
        for group, fuels in groups.items()
    }
    sums = {
        group: f"sum(mw) FILTER (WHERE {predicate})"
        for group, predicate in predicates.items()
    }
    domestic_generation = generation.filter(f"fuel_id <> {FUEL_IDS['imports']}")
    half_hours = domestic_generation.groupBy("period_start_utc", "grid_id").agg(
        *named_aggregates(year="max(date_key) DIV 10000", total="sum(mw)", **sums)
    )
    trailing = """CASE WHEN period_start_utc > last_period_utc - INTERVAL 1 YEAR THEN 'L12M'
                       WHEN period_start_utc > last_period_utc - INTERVAL 2 YEARS THEN 'P12M' END"""
    # Include the year in the join key to reduce skew on grid_id if the bounds are too large to broadcast.
    recent_bounds = with_columns(
        latest,
        utc_year="explode(sequence(year(last_period_utc) - 2, year(last_period_utc)))",
    )
    with_year = with_columns(half_hours, utc_year="year(period_start_utc)")
    with_year = with_year.join(
        broadcast_if_small(recent_bounds), ["grid_id", "utc_year"], "left"
    )
    exploded = with_year.selectExpr(
        "*", f"explode(array(string(year), {trailing})) AS period"
    )
    shares = {
        f"{group}_pct": round_half_away(
            f"try_divide(100 * double(sum({group})), double(sum(total)))", 1
        )
        for group in groups
    }
    terawatt_hours = round_half_away("double(sum(total)) / 2e6", 1)
    grouped = exploded.filter("period IS NOT NULL").groupBy("grid_id", "period")
    return grouped.agg(
        *named_aggregates(half_hours="count(*)", generated_twh=terawatt_hours, **shares)
    )


def target_pace(
    annual: DataFrame,
    latest: DataFrame,
    target: Target = TARGET,
    trend_years: int = 7,
    base_year: int = 2009,
) -> DataFrame:
    """Compare each grid's annual gain in clean share over recent full years with the gain required to meet the target.

    The last 12 months are dated at their midpoint, 183 days before the latest half-hour.
    """
    # Compute the slope from integer sums of tenths, so that a flat trend is exactly 0 and gives a null ratio.
    in_trend = f"year(last_period_utc) - {_PERIOD_YEAR} BETWEEN 1 AND {trend_years} AND clean_pct IS NOT NULL"
    periods = latest.join(annual, "grid_id", "left").selectExpr(
        "*",
        f"if({in_trend}, {_PERIOD_YEAR}, NULL) AS x",
        f"if({in_trend}, bigint(rint(clean_pct * 10)), NULL) AS y",
    )
    grid_trends = periods.groupBy("grid_id", "last_period_utc").agg(
        *named_aggregates(
            target_pct=f"double({target.clean_pct})",
            clean_l12m="max(clean_pct) FILTER (WHERE period = 'L12M')",
            clean_p12m="max(clean_pct) FILTER (WHERE period = 'P12M')",
            gas_l12m="max(gas_pct) FILTER (WHERE period = 'L12M')",
            clean_base=f"max(clean_pct) FILTER (WHERE period = '{base_year}')",
            trend_from_year="min(x)",
            trend_to_year="max(x)",
            slope="try_divide(count(x) * sum(x * y) - sum(x) * sum(y), 10 * (count(x) * sum(x * x) - sum(x) * sum(x)))",
        )
    )
    paces = grid_trends.selectExpr(
        "*",
        f"datediff(DATE '{target.day}', date(last_period_utc) - 183) / 365.25D AS years",
        "try_divide(target_pct - clean_l12m, years) AS needed",
    )
    return with_columns(
        paces,
        recent_pace=round_half_away("slope", 2),
        needed_pace=round_half_away("needed", 2),
        pace_ratio=round_half_away("try_divide(needed, slope)", 1),
        years_left=round_half_away("years", 2),
        projected_pct=round_half_away("clean_l12m + slope * years", 1),
    ).drop("slope", "years", "needed")


def _explode_year_range(start_year: str, end_year: int) -> str:
    return f"explode(if({start_year} <= {end_year}, sequence({start_year}, {end_year}), NULL)) AS year"


def build_glide_path(pace: DataFrame, target: Target = TARGET) -> DataFrame:
    """Interpolate linearly from the current clean share to the target and to the projection, at each year's midpoint."""
    with_start = with_columns(pace, start_x=_L12M_MIDPOINT)
    years = with_start.selectExpr(
        "*", _explode_year_range("int(ceil(start_x))", target.year)
    )
    elapsed_fraction = f"(year + 0.5D - start_x) / ({target.year} + 0.5D - start_x)"
    return years.selectExpr(
        "grid_id",
        "year",
        "start_x",
        f"clean_l12m + {elapsed_fraction} * (target_pct - clean_l12m) AS needed_pct",
        f"clean_l12m + {elapsed_fraction} * (projected_pct - clean_l12m) AS on_pace_pct",
    )


def build_share_timeline(
    annual: DataFrame, latest: DataFrame, target: Target = TARGET
) -> DataFrame:
    """Return one row per year from a grid's first year to the target year, with `kind` full, current, target or ahead.

    The year of the latest half-hour is never treated as full; it reports the last 12 months.
    """
    periods = latest.join(annual, "grid_id", "left").selectExpr(
        "*", "year(last_period_utc) AS this_year"
    )
    full_year_filter = f"FILTER (WHERE {_PERIOD_YEAR} < this_year)"
    grid_shares = periods.groupBy("grid_id", "this_year").agg(
        *named_aggregates(
            first_year=f"coalesce(min({_PERIOD_YEAR}) {full_year_filter}, this_year)",
            full_years=f"map_from_entries(collect_list(struct({_PERIOD_YEAR}, clean_pct)) {full_year_filter})",
            clean_l12m="max(clean_pct) FILTER (WHERE period = 'L12M')",
        )
    )
    return grid_shares.selectExpr(
        "*", _explode_year_range("first_year", target.year)
    ).selectExpr(
        "grid_id",
        "year",
        f"""CASE WHEN map_contains_key(full_years, year) THEN 'full' WHEN year = this_year THEN 'current'
                 WHEN year = {target.year} THEN 'target' ELSE 'ahead' END AS kind""",
        f"""CASE kind WHEN 'full' THEN full_years[year] WHEN 'current' THEN clean_l12m
                      WHEN 'target' THEN double({target.clean_pct}) END AS clean_pct""",
    )


def build_region_share_series(
    summary: DataFrame, annual: DataFrame, latest: DataFrame, first_year: int = 2019
) -> DataFrame:
    """Return regional and grid clean shares for full years and the last 12 months, with `x` as a fractional year."""
    region_shares = summary.join(latest, "grid_id").filter(
        f"period = 'L12M' OR {_PERIOD_YEAR} BETWEEN {first_year} AND year(last_period_utc) - 1"
    )
    grid_shares = annual.selectExpr("grid_id", "period", "clean_pct AS grid_clean_pct")
    midpoint_expr = f"coalesce({_PERIOD_YEAR} + 0.5D, {_L12M_MIDPOINT}) AS x"
    joined = region_shares.join(grid_shares, ["grid_id", "period"], "left")
    return joined.selectExpr(
        "grid_id", "region_id", "period", midpoint_expr, "clean_pct", "grid_clean_pct"
    )


def _unpivot_fuel_group_shares(annual: DataFrame) -> DataFrame:
    shares = annual.selectExpr(
        "grid_id", "period", *(f"{group}_pct AS {group}" for group in FUEL_GROUPS)
    )
    return shares.unpivot(["grid_id", "period"], None, "fuel_group", "share_pct")


def rank_fuel_groups(annual: DataFrame, minor_pct: float = 0.5) -> DataFrame:
    """Rank each period's fuel groups by descending share, flagging shares that are null or below `minor_pct`."""
    window_spec = f"PARTITION BY grid_id, period ORDER BY share_pct DESC, {position_in('fuel_group', _RANKING_ORDER)}"
    is_minor = f"share_pct IS NULL OR share_pct < {minor_pct}"
    return with_columns(
        _unpivot_fuel_group_shares(annual),
        position=f"row_number() OVER ({window_spec})",
        is_minor=is_minor,
    )


def summarize_fuel_transition(annual: DataFrame, latest: DataFrame) -> DataFrame:
    """Return each fuel group's share in its first, peak and latest full year. Tied peaks resolve to the earliest."""
    shares = (
        _unpivot_fuel_group_shares(annual)
        .join(latest, "grid_id")
        .selectExpr("*", f"{_PERIOD_YEAR} AS year")
    )
    full_years = shares.filter("share_pct IS NOT NULL AND year < year(last_period_utc)")
    return full_years.groupBy("grid_id", "fuel_group").agg(
        *named_aggregates(
            first_year="min(year)",
            first_pct="min_by(share_pct, year)",
            peak_year="max_by(year, struct(share_pct, -year))",
            peak_pct="max(share_pct)",
            latest_year="max(year)",
            latest_pct="max_by(share_pct, year)",
        )
    )
