"""Annual and daily losses that historical weather would cause to the current portfolio."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from wattgale.domain import MODEL_SETTINGS, PERILS, ModelSettings
from wattgale.functions.columns import (
    named_aggregates,
    literal,
    lookup,
    union_all,
    with_global_aggregates,
)


def in_record_period(settings: ModelSettings) -> str:
    """Return a SQL predicate for whether a loss row's day falls within its peril's period of record."""
    template = "peril = '{}' AND year(day) BETWEEN {} AND {}"
    return " OR ".join(
        template.format(peril, years[0], years[-1])
        for peril, years in settings.years.items()
    )


def record_length_years(settings: ModelSettings) -> str:
    """Return a SQL expression for the number of years of record for a row's peril."""
    return lookup(
        "peril", {peril: len(years) for peril, years in settings.years.items()}
    )


def explode_record_years(df: DataFrame, settings: ModelSettings) -> DataFrame:
    """Explode each row into one row per `peril` and `year` in that peril's period of record."""
    map_args = ", ".join(
        f"'{peril}', sequence({years[0]}, {years[-1]})"
        for peril, years in settings.years.items()
    )
    perils = df.selectExpr("*", f"explode(map({map_args})) AS (peril, years)")
    return perils.selectExpr(*df.columns, "peril", "explode(years) AS year")


def _filter_portfolio_losses(
    losses: DataFrame, portfolio: DataFrame, settings: ModelSettings
) -> DataFrame:
    in_period_df = losses.filter(in_record_period(settings)).selectExpr(
        "*", "year(day) AS year"
    )
    return in_period_df.join(portfolio, "region_id", "left_semi")


def annual_losses(
    losses: DataFrame, portfolio: DataFrame, settings: ModelSettings = MODEL_SETTINGS
) -> DataFrame:
    """Compute zero-filled losses per peril, year of record and portfolio region, with the expected annual loss (mean)."""
    year_spine = explode_record_years(portfolio.select("region_id"), settings)
    grouped_losses = union_all(
        [year_spine, _filter_portfolio_losses(losses, portfolio, settings)]
    ).groupBy("peril", "year", "region_id")
    totals = grouped_losses.agg(*named_aggregates(loss="coalesce(sum(loss), 0)"))
    return totals.selectExpr(
        "*", "avg(loss) OVER (PARTITION BY peril, region_id) AS eal"
    )


def compute_expected_losses(
    losses: DataFrame,
    portfolio: DataFrame,
    settings: ModelSettings = MODEL_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute per-peril and total expected annual loss, and the calibration year's loss, for each group with losses."""

    def loss_sum_expr(column: str, value: str | int) -> str:
        return f"coalesce(sum(loss) FILTER (WHERE {column} = {literal(value)}), 0)"

    agg_exprs = {
        f"{peril}_eal": f"{loss_sum_expr('peril', peril)} / {len(years)}"
        for peril, years in settings.years.items()
    }
    agg_exprs["eal"] = " + ".join(agg_exprs.values())
    agg_exprs[f"model_{settings.calibration_year}"] = loss_sum_expr(
        "year", settings.calibration_year
    )
    return (
        _filter_portfolio_losses(losses, portfolio, settings)
        .groupBy(*by)
        .agg(*named_aggregates(**agg_exprs))
    )


def loss_history(
    losses: DataFrame, portfolio: DataFrame, settings: ModelSettings = MODEL_SETTINGS
) -> DataFrame:
    """Return annual portfolio losses, null for perils outside their period of record, and flag the costliest year.

    Totals are compared after rounding to whole pounds. Ties go to the latest year.
    """
    year_spine = explode_record_years(
        losses.sparkSession.sql("SELECT 0D AS loss"), settings
    )
    by_year = union_all(
        [year_spine, _filter_portfolio_losses(losses, portfolio, settings)]
    ).groupBy("year")
    peril_aggs = {
        peril: f"sum(loss) FILTER (WHERE peril = '{peril}')" for peril in PERILS
    }
    totals = by_year.agg(*named_aggregates(**peril_aggs, total="sum(loss)"))
    totals_with_worst_year = with_global_aggregates(
        totals, worst_year="max_by(year, struct(round(total), year))"
    )
    return totals_with_worst_year.selectExpr(
        *totals.columns, "year = worst_year AS is_worst"
    )


def worst_days(losses: DataFrame, peril: str = "storm", count: int = 5) -> DataFrame:
    """Return the top `count` days by a peril's loss across all regions, ranked from 1. Ties go to the earlier day."""
    daily_losses = (
        losses.filter(col("peril") == peril)
        .groupBy("day")
        .agg(*named_aggregates(loss="sum(loss)", regions="count(*)"))
    )
    top_days = daily_losses.orderBy(desc("loss"), "day").limit(count)
    ranked_df = with_global_aggregates(
        top_days, ranking="sort_array(collect_list(struct(-loss, day))).day"
    )
    return ranked_df.selectExpr(
        "int(array_position(ranking, day)) AS position", *top_days.columns
    )
