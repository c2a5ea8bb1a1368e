"""Frequency and severity models for daily losses.

A model is one row per scope and peril that holds the scope's daily losses as a sorted array. There is at most one
loss per day of record, so the array size is bounded by the record period (17,167 values for 47 years) regardless of
the number of readings, warnings or regions.
"""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wattgale.domain import MODEL_SETTINGS, PERILS, ModelSettings
from wattgale.functions.columns import (
    named_aggregates,
    literal,
    union_all,
    with_columns,
)
from wattgale.functions.kernels import fit_pareto
from wattgale.functions.numbers import TOLERANCE, sorted_quantile
from wattgale.operators.history import in_record_period, record_length_years

SCOPE_KEY = ["scope", "region_id"]


def build_region_scopes(portfolio: DataFrame) -> DataFrame:
    """Build one scope row for each region in the portfolio."""
    return portfolio.selectExpr("'region' AS scope", "region_id")


def build_portfolio_scope(spark: SparkSession) -> DataFrame:
    """Build the single scope row that covers all regions."""
    return spark.sql("SELECT 'portfolio' AS scope, bigint(NULL) AS region_id")


def assign_region_scopes(losses: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Assign each loss to its region's scope, dropping regions outside the portfolio."""
    return losses.join(build_region_scopes(portfolio), "region_id")


def assign_portfolio_scope(losses: DataFrame) -> DataFrame:
    """Assign all losses to the portfolio scope."""
    return with_columns(losses, scope="'portfolio'", region_id="bigint(NULL)")


def build_loss_models(
    losses: DataFrame, scopes: DataFrame, settings: ModelSettings = MODEL_SETTINGS
) -> DataFrame:
    """Build a model per scope and peril, including those with no losses. `losses` must have the columns of `scopes`.

    Each scope's losses are summed per day first, so a storm that hits many regions counts as one large loss.
    """
    by_day = losses.where(in_record_period(settings)).groupBy(
        *scopes.columns, "peril", "day"
    )
    return build_models_from_daily_losses(
        by_day.agg(F.sum("loss").alias("loss")), scopes, settings
    )


def build_models_from_daily_losses(
    daily_losses: DataFrame, scopes: DataFrame, settings: ModelSettings = MODEL_SETTINGS
) -> DataFrame:
    """Build models as in `build_loss_models`, from losses already summed per day and filtered to the record period."""
    model_keys = with_columns(scopes, peril=f"explode({literal(PERILS)})")
    by_model = union_all([model_keys, daily_losses]).groupBy(*model_keys.columns)
    models = by_model.agg(*named_aggregates(losses="sort_array(collect_list(loss))"))
    return with_columns(
        models, per_year=f"size(losses) / {record_length_years(settings)}"
    )


def summarize_frequency_severity(models: DataFrame) -> DataFrame:
    """Return each model's loss day count, annual rate, mean loss and maximum loss, all 0 if it has no losses."""
    return models.selectExpr(
        "* EXCEPT (losses, per_year)",
        "bigint(size(losses)) AS loss_days",
        "per_year",
        "aggregate(losses, 0D, (total, loss) -> total + loss) / greatest(size(losses), 1) AS mean_loss",
        "coalesce(array_max(losses), 0) AS max_loss",
    )


def with_tail_fits(
    models: DataFrame,
    settings: ModelSettings = MODEL_SETTINGS,
    share: str | None = None,
) -> DataFrame:
    """Add `tail`: a generalised Pareto fit to the largest losses, or null if there is not enough data to fit.

    Its fields are threshold, excesses, fitted_shape, shape (capped, without refitting) and scale. `share` names a
    column with a per-model tail share that overrides the one in `settings`.
    """

    @pandas_udf("shape DOUBLE, scale DOUBLE")
    def fit_pareto_udf(excesses: pd.Series) -> pd.DataFrame:
        fits = [
            fit_pareto(values) if len(values) else (None, None) for values in excesses
        ]
        return pd.DataFrame(fits, columns=["shape", "scale"], dtype=float)

    threshold_expr = sorted_quantile(
        "losses", f"1 - {share or literal(settings.tail_share)}"
    )
    excesses_expr = f"filter(transform(losses, loss -> loss - threshold), excess -> excess > {TOLERANCE} * threshold)"
    # Models are small but expensive to fit. Repartition so that AQE does not coalesce them into a single task.
    fitted = (
        models.repartition(models.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(
            "*",
            f"if(size(losses) >= {settings.tail_min_losses}, {threshold_expr}, NULL) AS threshold",
            f"{excesses_expr} AS above",
        )
        .withColumn("fit", fit_pareto_udf("above"))
    )
    tail_expr = f"""struct(threshold, bigint(size(above)) AS excesses, fit.shape AS fitted_shape,
                      least(fit.shape, double({settings.tail_max_shape})) AS shape, fit.scale AS scale)"""
    return fitted.selectExpr(
        *models.columns, f"if(size(above) > 0, {tail_expr}, NULL) AS tail"
    )


def fit_tails(models: DataFrame, settings: ModelSettings = MODEL_SETTINGS) -> DataFrame:
    """Fit each model's tail and flatten it into columns, dropping models with no fit."""
    tails = with_tail_fits(models, settings)
    return tails.selectExpr(
        "* EXCEPT (losses, per_year, tail)", "inline(array_compact(array(tail)))"
    )
