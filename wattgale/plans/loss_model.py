"""The storm and flood loss model, from hazard data to risk metrics."""

import logging

from pyspark.sql import DataFrame, Row

from wattgale.domain import MODEL_SETTINGS, ModelSettings
from wattgale.functions.columns import literal, with_columns
from wattgale.operators import (
    calibration,
    floods,
    history,
    risk,
    severity,
    storms,
    uncertainty,
    year_losses,
)
from wattgale.operators.severity import SCOPE_KEY
from wattgale.plans.hazards import Hazards
from wattgale.session import run_in_parallel, locked_cached_property
from wattgale.sources.storage import materialise

log = logging.getLogger(__name__)

_UNUSABLE_SCALE_REASONS = {
    "storm": "the calibration events have no wind claims or no storm index",
    "flood": "the calibration year has no flood warnings, or its storms alone exceed its total",
}


class LossModel:
    """Exposes each stage of the loss model as a lazily computed, cached property.

    Gusts and warnings are only read upstream of `unit_losses`, which is materialised with at most one row per peril,
    region and day, so downstream cost does not depend on input volume. With `reuse`, the damaging gusts are also
    materialised, which avoids recomputing them for the sensitivity analysis or the price study.
    """

    def __init__(
        self,
        hazards: Hazards,
        settings: ModelSettings = MODEL_SETTINGS,
        reuse: bool = False,
    ):
        self.hazards = hazards
        self.settings = settings
        self.spark = hazards.spark
        self._reuse = reuse

    @locked_cached_property
    def damaging_gusts(self) -> DataFrame:
        thresholds = storms.compute_gust_thresholds(
            self.hazards.gusts, self.settings.gust_quantile
        )
        gusts = storms.damaging_gusts(
            self.hazards.gusts, materialise(thresholds, "gust-thresholds")
        )
        return materialise(gusts, "damaging-gusts") if self._reuse else gusts

    @locked_cached_property
    def storm_losses(self) -> DataFrame:
        powers = [self.settings.damage_power]
        return storms.storm_losses(
            self.damaging_gusts, self.hazards.portfolio, powers
        ).drop("power")

    @locked_cached_property
    def flood_losses(self) -> DataFrame:
        return floods.flood_losses(self.hazards.warnings, self.hazards.areas)

    @locked_cached_property
    def _storm_units(self) -> DataFrame:
        return materialise(
            calibration.build_loss_table(storm=self.storm_losses), "storm-units"
        )

    @locked_cached_property
    def _flood_units(self) -> DataFrame:
        return materialise(
            calibration.build_loss_table(flood=self.flood_losses), "flood-units"
        )

    @locked_cached_property
    def unit_losses(self) -> DataFrame:
        """The uncalibrated loss table for both perils."""
        storm_units, flood_units = run_in_parallel(
            self.spark, [lambda: self._storm_units, lambda: self._flood_units]
        )
        return storm_units.unionByName(flood_units)

    @locked_cached_property
    def _scale_sums(self) -> DataFrame:
        return calibration.compute_calibration_scales(
            self.unit_losses, self.hazards.events, self.settings
        )

    @locked_cached_property
    def calibration(self) -> Row:
        """The storm and flood scale factors and their input totals. Logs a warning for a null or non-positive scale."""
        [row] = self._scale_sums.collect()
        for peril, reason in _UNUSABLE_SCALE_REASONS.items():
            if (scale := row[f"{peril}_scale"]) is None or scale <= 0:
                log.warning(
                    "invalid calibration: %s_scale is %s, as %s; that peril has no losses",
                    peril,
                    scale,
                    reason,
                )
        return row

    @locked_cached_property
    def scales(self) -> DataFrame:
        """`calibration` as a single-row DataFrame."""
        row = self.calibration
        columns = (
            f"CAST({literal(row[name])} AS {dtype}) AS {name}"
            for name, dtype in self._scale_sums.dtypes
        )
        return self.spark.sql(f"SELECT {', '.join(columns)}")

    @locked_cached_property
    def losses(self) -> DataFrame:
        """The calibrated loss table, in GBP."""
        return calibration.calibrate_losses(self.unit_losses, self.scales)

    @locked_cached_property
    def loss_history(self) -> DataFrame:
        return history.loss_history(self.losses, self.hazards.portfolio, self.settings)

    @locked_cached_property
    def worst_storm_days(self) -> DataFrame:
        """The days with the highest storm losses. Reads no flood data, since storms are calibrated before floods."""
        scales = calibration.compute_calibration_scales(
            self._storm_units, self.hazards.events, self.settings
        )
        return history.worst_days(
            calibration.calibrate_losses(self._storm_units, scales)
        )

    @locked_cached_property
    def backtest(self) -> DataFrame:
        return calibration.backtest(self.losses, self.hazards.events)

    @locked_cached_property
    def region_models(self) -> DataFrame:
        portfolio = self.hazards.portfolio
        scoped_losses = severity.assign_region_scopes(self.losses, portfolio)
        return severity.build_loss_models(
            scoped_losses, severity.build_region_scopes(portfolio), self.settings
        )

    @locked_cached_property
    def portfolio_models(self) -> DataFrame:
        scoped_losses = severity.assign_portfolio_scope(self.losses)
        return severity.build_loss_models(
            scoped_losses, severity.build_portfolio_scope(self.spark), self.settings
        )

    @locked_cached_property
    def all_models(self) -> DataFrame:
        return self.region_models.unionByName(self.portfolio_models)

    def sample(self, models: DataFrame) -> DataFrame:
        """Simulate the year-loss table for each scope."""
        return self._sample_fitted(severity.with_tail_fits(models, self.settings))

    def _sample_fitted(self, fitted_models: DataFrame) -> DataFrame:
        # xxhash64 ignores nulls, so the random stream for the portfolio (null region_id) depends only on the seed.
        stream_expr = f"xxhash64({self.settings.seed}, region_id)"
        return year_losses.sample_years(
            fitted_models, SCOPE_KEY, self.settings.sampled_years, stream_expr
        )

    def curves(self, models: DataFrame) -> DataFrame:
        """Return the sorted annual losses for each scope."""
        return year_losses.build_loss_curves(self.sample(models), SCOPE_KEY)

    def return_levels(self, models: DataFrame) -> DataFrame:
        """Compute each scope's losses at return periods of 2 to 500 years."""
        fitted_models = materialise(
            severity.with_tail_fits(models, self.settings), "fitted-models"
        )
        return year_losses.return_levels(
            self._sample_fitted(fitted_models),
            SCOPE_KEY,
            n_groups=fitted_models.count(),
        )

    @locked_cached_property
    def region_risk(self) -> DataFrame:
        frequency_severity = severity.summarize_frequency_severity(self.region_models)
        return risk.region_risk(
            self.hazards.portfolio, frequency_severity, self.curves(self.region_models)
        )

    @locked_cached_property
    def portfolio_risk(self) -> DataFrame:
        portfolio = self.hazards.portfolio
        expected_losses = history.compute_expected_losses(
            self.losses, portfolio, self.settings
        )
        return risk.portfolio_risk(
            portfolio, expected_losses, self.scales, self.curves(self.portfolio_models)
        )

    @locked_cached_property
    def seed_spread(self) -> DataFrame:
        return uncertainty.seed_spread(
            severity.with_tail_fits(self.portfolio_models, self.settings), self.settings
        )

    @locked_cached_property
    def history_bootstrap(self) -> DataFrame:
        return uncertainty.history_bootstrap(self.losses, self.settings)

    def _storm_by_power(self) -> DataFrame:
        powers = uncertainty.get_variant_powers(self.settings)
        return materialise(
            storms.storm_losses(self.damaging_gusts, self.hazards.portfolio, powers),
            "storm-by-power",
        )

    def _flood_by_power(self) -> DataFrame:
        return with_columns(
            self._flood_units,
            power=f"explode({literal(uncertainty.get_variant_powers(self.settings))})",
        )

    @locked_cached_property
    def sensitivity(self) -> DataFrame:
        storm_losses, flood_losses = run_in_parallel(
            self.spark, [self._storm_by_power, self._flood_by_power]
        )
        unit_losses = calibration.build_loss_table(
            ["power"], storm=storm_losses, flood=flood_losses
        )
        variant_scales = materialise(
            uncertainty.compute_variant_scales(
                unit_losses, self.hazards.events, self.settings
            ),
            "variants",
        )
        return uncertainty.sensitivity(
            unit_losses, variant_scales, self.hazards.portfolio, self.settings
        )
