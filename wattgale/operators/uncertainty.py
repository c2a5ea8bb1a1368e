"""Sensitivity of the portfolio's 1-in-200 loss to the random seed, the historical sample and modelling assumptions.

Seeds, runs and variants are key columns, so each analysis fits and samples all of its models in one query plan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattgale.domain import MODEL_SETTINGS, PERILS, ModelSettings
from wattgale.functions.columns import (
    named_aggregates,
    lookup,
    with_columns,
    with_global_aggregates,
)
from wattgale.operators import calibration, history, severity
from wattgale.operators.year_losses import level, build_loss_curves, sample_years

ALTERNATIVE_POWERS = (2, 4)
ALTERNATIVE_TAIL_SHARES = {"tail_5": 0.05, "tail_20": 0.20, "tail_none": 0.0}


def _simulate_rp200(
    models: DataFrame, key_col: str, seed_expr: str, settings: ModelSettings
) -> DataFrame:
    sampled_years = sample_years(models, [key_col], settings.sampled_years, seed_expr)
    return build_loss_curves(sampled_years, [key_col]).selectExpr(
        key_col, f"{level('total', 200)} AS rp200"
    )


def seed_spread(
    fitted_models: DataFrame,
    settings: ModelSettings = MODEL_SETTINGS,
    num_seeds: int = 10,
) -> DataFrame:
    """Simulate the portfolio's 1-in-200 loss for consecutive seeds, and add the minimum and maximum across seeds."""
    seeded = fitted_models.selectExpr(
        "*",
        f"explode(sequence({settings.seed}, {settings.seed + num_seeds - 1})) AS seed",
    )
    return_levels = _simulate_rp200(seeded, "seed", "xxhash64(seed)", settings)
    return with_global_aggregates(
        return_levels, rp200_min="min(rp200)", rp200_max="max(rp200)"
    )


def history_bootstrap(
    losses: DataFrame, settings: ModelSettings = MODEL_SETTINGS, num_runs: int = 30
) -> DataFrame:
    """Bootstrap the 1-in-200 loss by resampling each peril's years of record with replacement and refitting.

    Returns one row per run with the resampled years, and the 10th, 50th and 90th percentiles across all runs.
    """
    runs = losses.sparkSession.sql(f"SELECT explode(sequence(1, {num_runs})) AS run")
    first_year = lookup(
        "peril", {peril: years[0] for peril, years in settings.years.items()}
    )
    offset = f"pmod(xxhash64({settings.seed}, run, peril, year), {history.record_length_years(settings)})"
    resampled_years = with_columns(
        history.explode_record_years(runs, settings),
        year=f"int({first_year} + {offset})",
    )

    daily_losses = losses.groupBy("peril", "day").agg(
        *named_aggregates(loss="sum(loss)", year="year(day)")
    )
    models = severity.build_models_from_daily_losses(
        daily_losses.join(resampled_years, ["peril", "year"]), runs, settings
    )
    seed_expr = f"xxhash64({settings.seed}, 'bootstrap', run)"
    return_levels = _simulate_rp200(
        severity.with_tail_fits(models, settings), "run", seed_expr, settings
    )

    agg_exprs = {
        f"{peril}_years": f"sort_array(collect_list(year) FILTER (WHERE peril = '{peril}'))"
        for peril in PERILS
    }
    report = (
        resampled_years.groupBy("run")
        .agg(*named_aggregates(**agg_exprs))
        .join(return_levels, "run")
    )
    return with_global_aggregates(
        report, **{f"rp200_p{p}": f"percentile(rp200, {p / 100})" for p in (10, 50, 90)}
    )


def build_variants(
    events: DataFrame, settings: ModelSettings = MODEL_SETTINGS
) -> DataFrame:
    """List the base model and one variant per alternative damage power, alternative tail share and calibration event.

    `model` uniquely identifies the variant. A non-null event_id means storms are calibrated on that event alone.
    """
    power = settings.damage_power
    tail_share = settings.tail_share
    variant_params = [
        ("base", power, tail_share),
        *(
            (f"power_{alt_power}", alt_power, tail_share)
            for alt_power in ALTERNATIVE_POWERS
        ),
        *(
            (name, power, alt_share)
            for name, alt_share in ALTERNATIVE_TAIL_SHARES.items()
        ),
    ]
    values = ", ".join(
        "('{}', bigint(NULL), double({}), double({}))".format(*params)
        for params in variant_params
    )
    parameter_variants = events.sparkSession.sql(
        f"VALUES {values} AS choices(variant, event_id, power, tail_share)"
    )
    event_variants = calibration.filter_calibration_events(events).selectExpr(
        "'event_only'", "event_id", f"double({power})", f"double({tail_share})"
    )
    return parameter_variants.union(event_variants).selectExpr(
        "concat_ws(':', variant, event_id) AS model", "*"
    )


def get_variant_powers(settings: ModelSettings = MODEL_SETTINGS) -> Sequence[float]:
    """Return the distinct damage powers for which the variants need storm losses."""
    return sorted(
        {float(power) for power in (settings.damage_power, *ALTERNATIVE_POWERS)}
    )


def compute_variant_scales(
    unscaled_losses: DataFrame,
    events: DataFrame,
    settings: ModelSettings = MODEL_SETTINGS,
) -> DataFrame:
    """Compute storm_scale and flood_scale for each row of `build_variants`, given unscaled losses by `power`."""
    variants = build_variants(events, settings)
    # Match each event to its own single-event variant and to every variant with a null event_id.
    keyed_events = events.selectExpr(
        "*", "explode(array(string(event_id), 'all')) AS selection"
    ).drop("event_id")
    model_events = keyed_events.join(
        variants.selectExpr("model", "coalesce(string(event_id), 'all') AS selection"),
        "selection",
    )
    model_losses = unscaled_losses.join(variants.select("model", "power"), "power")
    scales = calibration.compute_calibration_scales(
        model_losses, model_events, settings, by=["model"]
    )
    return variants.join(
        scales.select("model", "storm_scale", "flood_scale"), "model", "left"
    )


def sensitivity(
    unscaled_losses: DataFrame,
    variant_scales: DataFrame,
    portfolio: DataFrame,
    settings: ModelSettings = MODEL_SETTINGS,
) -> DataFrame:
    """Compute each variant's expected annual loss, 1-in-200 loss and change in 1-in-200 loss from the base model.

    `variant_scales` is the output of `compute_variant_scales`. All variants use the same random stream, so their
    differences reflect the modelling assumptions rather than sampling noise.
    """
    model_losses = unscaled_losses.join(
        variant_scales.select("model", "power"), "power"
    )
    losses = calibration.calibrate_losses(model_losses, variant_scales, by=["model"])
    expected_losses = history.compute_expected_losses(
        losses, portfolio, settings, by=["model"]
    )
    models = severity.build_loss_models(
        losses, variant_scales.select("model"), settings
    ).join(variant_scales, "model")
    fitted_models = severity.with_tail_fits(models, settings, share="tail_share")
    return_levels = _simulate_rp200(
        fitted_models, "model", f"xxhash64({settings.seed})", settings
    )
    report = variant_scales.join(return_levels, "model").join(
        expected_losses, "model", "left"
    )
    report = report.selectExpr(
        "variant",
        "event_id",
        "storm_scale",
        "flood_scale",
        "coalesce(eal, 0) AS eal",
        "rp200",
    )
    baseline_expr = "max(rp200) FILTER (WHERE variant = 'base')"
    with_baseline = with_global_aggregates(
        report, base=baseline_expr, rp200_low="min(rp200)", rp200_high="max(rp200)"
    )
    change_expr = "100 * (try_divide(rp200, base) - 1) AS change_pct"
    return with_baseline.selectExpr(
        *report.columns, change_expr, "rp200_low", "rp200_high"
    )
