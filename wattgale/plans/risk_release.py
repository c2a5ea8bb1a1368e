"""Publish the results of the loss model and the price study."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame

from wattgale.functions.columns import named_aggregates
from wattgale.operators import price_wind
from wattgale.operators.severity import SCOPE_KEY
from wattgale.plans.facts import Facts
from wattgale.plans.loss_model import LossModel
from wattgale.session import run_in_parallel
from wattgale.sources.publishing import ReleaseStore, write_json
from wattgale.sources.storage import materialise


def _collect_as_array(report: DataFrame) -> Column:
    """Return a scalar subquery that collects a small report into an array of structs, sorted by its columns."""
    return report.selectExpr("sort_array(collect_list(struct(*)))").scalar()


def _build_portfolio_record(model: LossModel) -> DataFrame:
    nested_columns = {
        "return_levels": _collect_as_array(
            model.return_levels(model.portfolio_models).drop(*SCOPE_KEY)
        ),
        "loss_history": _collect_as_array(model.loss_history),
        "worst_days": _collect_as_array(model.worst_storm_days),
    }
    return model.portfolio_risk.withColumns(nested_columns)


def _build_sensitivity_records(model: LossModel) -> DataFrame:
    variants = model.sensitivity
    uncertainty_columns = {
        "seeds": model.seed_spread.selectExpr(
            "first(struct(rp200_min, rp200_max))"
        ).scalar(),
        "history": model.history_bootstrap.selectExpr(
            "first(struct(rp200_p10, rp200_p50, rp200_p90))"
        ).scalar(),
    }
    return variants.withColumns(uncertainty_columns).select(
        *variants.columns, "seeds.*", "history.*"
    )


def _build_price_records(model: LossModel, facts: Facts) -> DataFrame:
    daily_price_wind = price_wind.join_daily_price_wind(
        facts["prices"], facts["weather"]
    )
    relative_prices = materialise(
        price_wind.with_relative_price(daily_price_wind), "relative-prices"
    )
    deciles = price_wind.wind_deciles(relative_prices).selectExpr(
        "grid_id", "struct(* EXCEPT (grid_id)) AS decile"
    )
    deciles_by_grid = deciles.groupBy("grid_id").agg(
        *named_aggregates(wind_deciles="sort_array(collect_list(decile))")
    )
    summary = price_wind.price_wind_summary(
        price_wind.flag_storm_days(relative_prices, model.damaging_gusts)
    )
    return summary.join(deciles_by_grid, "grid_id")


def _build_metadata_record(model: LossModel, built: date) -> DataFrame:
    return model.scales.selectExpr(
        f"'{built}' AS built",
        *(
            f"array({years[0]}, {years[-1]}) AS {peril}_years"
            for peril, years in model.settings.years.items()
        ),
        f"{model.settings.sampled_years} AS sampled_years",
        "is_valid AS calibration_is_valid",
    )


def publish_model(
    model: LossModel, facts: Facts, releases: ReleaseStore, built: date
) -> None:
    """Run the full loss model and the price study, and publish their six outputs as a single release."""
    output_builders = {
        "regions": lambda: model.region_risk,
        "portfolio": partial(_build_portfolio_record, model),
        "checks": lambda: model.backtest,
        "sensitivity": partial(_build_sensitivity_records, model),
        "prices": partial(_build_price_records, model, facts),
        "meta": partial(_build_metadata_record, model, built),
    }

    def write_output(folder: str, builder: Callable[[], DataFrame]) -> None:
        write_json(builder(), folder)

    with releases.next_version() as release_dir:
        run_in_parallel(
            model.spark,
            (
                partial(write_output, f"{release_dir}/{name}", builder)
                for name, builder in output_builders.items()
            ),
        )
