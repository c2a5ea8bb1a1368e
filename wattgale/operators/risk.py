"""Headline risk metrics for each region and for the whole portfolio."""

from pyspark.sql import DataFrame

from wattgale.domain import PERILS
from wattgale.functions.columns import named_aggregates, with_columns
from wattgale.functions.numbers import round_half_even
from wattgale.operators.year_losses import level

_HEADLINE_RETURN_LEVELS = [
    f"{level('total', years)} AS rp{years}" for years in (10, 200)
]


def region_risk(
    portfolio: DataFrame, frequency: DataFrame, loss_curves: DataFrame
) -> DataFrame:
    """Compute each region's expected annual loss (EAL), return levels and cost per property, ranked by cost and EAL.

    `frequency` and `loss_curves` must be at region scope. EAL is the annual rate of loss days times their mean loss.
    """
    metric_exprs = {
        f"{peril}_eal": f"max(per_year * mean_loss) FILTER (WHERE peril = '{peril}')"
        for peril in PERILS
    }
    metric_exprs["eal"] = "sum(per_year * mean_loss)"
    for peril in PERILS:
        metric_exprs[f"{peril}_days_per_year"] = (
            f"max(per_year) FILTER (WHERE peril = '{peril}')"
        )
        metric_exprs[f"{peril}_loss_per_day"] = (
            f"max(mean_loss) FILTER (WHERE peril = '{peril}')"
        )
    expected_losses = frequency.groupBy("region_id").agg(
        *named_aggregates(**metric_exprs)
    )
    return_levels = loss_curves.selectExpr(
        "scope", "region_id", *_HEADLINE_RETURN_LEVELS
    )
    regions = portfolio.join(expected_losses, "region_id").join(
        return_levels, "region_id"
    )
    return with_columns(
        regions, cost_per_property=round_half_even("try_divide(eal, properties)", 2)
    ).selectExpr(
        "region_id",
        "region_name",
        "properties",
        "flood_coverage",
        *metric_exprs,
        "cost_per_property",
        "row_number() OVER (PARTITION BY scope ORDER BY cost_per_property DESC, region_id) AS cost_rank",
        "row_number() OVER (PARTITION BY scope ORDER BY eal DESC, region_id) AS eal_rank",
        "rp10",
        "rp200",
    )


def portfolio_risk(
    portfolio: DataFrame,
    expected_losses: DataFrame,
    scales: DataFrame,
    loss_curves: DataFrame,
) -> DataFrame:
    """Return one row with the portfolio's property count, expected losses, calibration scales and return levels."""
    scalar_subqueries = {
        "properties": portfolio.selectExpr("coalesce(sum(properties), 0)").scalar(),
        "expected": expected_losses.selectExpr("struct(*)").scalar(),
        "scales": scales.selectExpr("struct(storm_scale, flood_scale)").scalar(),
    }
    return loss_curves.withColumns(scalar_subqueries).selectExpr(
        "properties",
        "expected.*",
        "scales.*",
        "sampled_eal",
        *_HEADLINE_RETURN_LEVELS,
        *(f"{level(peril, 200)} AS {peril}_rp200" for peril in PERILS),
    )
