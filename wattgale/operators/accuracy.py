"""Accuracy metrics for published data: forecasts against actuals, and fuel shares against metered output."""

from pyspark.sql import DataFrame

from wattgale.domain import FUEL_IDS
from wattgale.functions.columns import named_aggregates, is_in, union_all, with_columns

# Published shares do not cover storage, so it is excluded from the metered shares as well.
_COMMON_FUEL_IDS = [fuel_id for fuel, fuel_id in FUEL_IDS.items() if fuel != "storage"]


def compute_forecast_accuracy(national: DataFrame) -> DataFrame:
    """Compute intensity forecast error metrics (forecast minus actual, in gCO2/kWh) per grid and local month.

    `scored` counts the half-hours with both a forecast and an actual. The mean actual, bias, MAE and RMSE cover only
    those half-hours, and are null for a month without any.
    """
    month_expr = "make_date(date_key DIV 10000, date_key DIV 100 % 100, 1)"
    return (
        with_columns(national, month=month_expr, error="forecast - actual")
        .groupBy("grid_id", "month")
        .agg(
            *named_aggregates(
                half_hours="count(*)",
                scored="count(error)",
                mean_actual="avg(actual) FILTER (WHERE error IS NOT NULL)",
                bias="avg(error)",
                mae="avg(abs(error))",
                rmse="sqrt(avg(error * error))",
            )
        )
    )


def join_reported_and_metered_shares(
    mix: DataFrame, generation: DataFrame
) -> DataFrame:
    """Return the `reported` and `metered` percentage shares for each grid, half-hour and fuel that has at least one.

    A metered share is the fuel's megawatts divided by the total for all fuels except storage, including duplicates and
    negative values. It is null if that total is not positive. Both fact tables are partially aggregated to one row per
    half-hour before a single shuffle, which avoids both a window for the totals and a full outer join.
    """
    combined = union_all([mix, generation]).filter(is_in("fuel_id", _COMMON_FUEL_IDS))
    share_aggs = {
        f"share_{fuel}": f"max(share_pct) FILTER (WHERE fuel_id = {fuel})"
        for fuel in _COMMON_FUEL_IDS
    }
    mw_aggs = {
        f"mw_{fuel}": f"sum(mw) FILTER (WHERE fuel_id = {fuel})"
        for fuel in _COMMON_FUEL_IDS
    }
    periods = combined.groupBy("period_start_utc", "grid_id", "date_key")
    periods = periods.agg(
        *named_aggregates(
            **share_aggs, **mw_aggs, total="if(sum(mw) > 0, double(sum(mw)), NULL)"
        )
    )
    stack_args = ", ".join(
        f"{fuel}, double(share_{fuel}), 100 * double(mw_{fuel}) / total"
        for fuel in _COMMON_FUEL_IDS
    )
    unpivot_expr = (
        f"stack({len(_COMMON_FUEL_IDS)}, {stack_args}) AS (fuel_id, reported, metered)"
    )
    shares = periods.selectExpr("grid_id", "period_start_utc", "date_key", unpivot_expr)
    return shares.filter("reported IS NOT NULL OR metered IS NOT NULL")


def reconcile_mix(shares: DataFrame) -> DataFrame:
    """Summarise the output of `join_reported_and_metered_shares` per grid, local year and fuel.

    Counts the `matched`, reported-only and metered-only rows, and measures the gap between matched shares in percentage
    points. The means and gaps are null when no rows are matched.
    """
    with_gaps = with_columns(
        shares, year="int(date_key DIV 10000)", gap="abs(reported - metered)"
    )
    return with_gaps.groupBy("grid_id", "year", "fuel_id").agg(
        *named_aggregates(
            matched="count(gap)",
            only_reported="count_if(metered IS NULL)",
            only_metered="count_if(reported IS NULL)",
            reported_pct="avg(reported) FILTER (WHERE gap IS NOT NULL)",
            metered_pct="avg(metered) FILTER (WHERE gap IS NOT NULL)",
            mean_gap="avg(gap)",
            max_gap="max(gap)",
        )
    )
