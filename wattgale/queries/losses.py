"""Queries on storm and flood losses, from the daily index to return levels and their uncertainty."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattgale.functions.columns import named_aggregates, union_all
from wattgale.operators import calibration, history, severity
from wattgale.plans.hazards import Hazards
from wattgale.plans.loss_model import LossModel
from wattgale.plans.risk_release import publish_model
from wattgale.queries import AS_OF, build_feed_facts
from wattgale.sources.publishing import ReleaseStore
from wattgale.sources.storage import scratch_folder
from wattgale.sources.tables import Tables

# Maps each published output to the field summed for its control total.
_CONTROL_FIELDS = {
    "regions": "eal",
    "portfolio": "eal",
    "checks": "model",
    "sensitivity": "eal",
    "prices": "days",
    "meta": "sampled_years",
}


def loss_model(spark: SparkSession, data_dir: str) -> LossModel:
    """Build the loss model with default settings from a directory of input tables."""
    return LossModel(Hazards(Tables(spark, data_dir)))


def storm_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily storm loss index per region from gusts above that region's 98th percentile."""
    return loss_model(spark, data_dir).storm_losses


def flood_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-issue flood warnings per region and day as units of flood loss."""
    return loss_model(spark, data_dir).flood_losses


def event_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uncalibrated storm and flood losses within each observed event's date range."""
    model = loss_model(spark, data_dir)
    return calibration.compute_event_losses(model.unit_losses, model.hazards.events)


def calibration_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss in pounds per unit of storm index and per flood warning, fitted to observed claims."""
    return loss_model(spark, data_dir).scales


def calibrated_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily loss in pounds per peril and region, from which all risk metrics are derived."""
    return loss_model(spark, data_dir).losses


def annual_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss per peril, year and region, with its mean as the expected annual loss."""
    model = loss_model(spark, data_dir)
    return history.annual_losses(model.losses, model.hazards.portfolio)


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical year's loss on the current portfolio, flagging the costliest."""
    return loss_model(spark, data_dir).loss_history


def worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five days by storm loss across the portfolio."""
    return loss_model(spark, data_dir).worst_storm_days


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare modelled losses with observed claims, and return a verdict for each event."""
    return loss_model(spark, data_dir).backtest


def frequency_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and severity of daily losses for each region and the whole portfolio."""
    return severity.summarize_frequency_severity(loss_model(spark, data_dir).all_models)


def fit_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a generalised Pareto distribution to the top 10% of daily losses for each scope and peril."""
    return severity.fit_tails(loss_model(spark, data_dir).all_models)


def year_loss_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate 100,000 years of portfolio losses from the fitted frequency and severity."""
    model = loss_model(spark, data_dir)
    return model.sample(model.portfolio_models).drop(*severity.SCOPE_KEY)


def return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual loss at return periods of 2 to 500 years for each region and the whole portfolio."""
    model = loss_model(spark, data_dir)
    return model.return_levels(model.all_models)


def history_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty in the portfolio's 1-in-200 loss by bootstrapping historical years."""
    return loss_model(spark, data_dir).history_bootstrap


def seed_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sampling noise in the portfolio's 1-in-200 loss across ten random seeds."""
    return loss_model(spark, data_dir).seed_spread


def sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's mean and 1-in-200 loss, varying one modelling assumption at a time."""
    return loss_model(spark, data_dir).sensitivity


def region_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's expected and tail losses, cost per property and rank."""
    return loss_model(spark, data_dir).region_risk


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's expected annual loss, 1-in-10 and 1-in-200 losses, and calibration."""
    return loss_model(spark, data_dir).portfolio_risk


def loss_model_run(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run and publish the full model, and return each output's record count and control total."""
    releases = ReleaseStore(spark, scratch_folder(spark, "risk"))
    model = LossModel(Hazards(Tables(spark, data_dir)), reuse=True)
    publish_model(model, build_feed_facts(spark, data_dir), releases, now.date())
    return union_all(
        releases.read_records([output]).agg(
            lit(output).alias("output"),
            *named_aggregates(
                records="count(*)", total=f"coalesce(sum(double(fields['{field}'])), 0)"
            ),
        )
        for output, field in _CONTROL_FIELDS.items()
    )
