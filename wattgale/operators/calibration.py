"""Calibrate loss units to pounds using observed insurance claims, and backtest the result against those claims.

A loss table has the columns peril, region_id, day and loss. The optional `by` columns are grouping keys that identify
each model when several are calibrated at once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wattgale.domain import MODEL_SETTINGS, PERILS, ModelSettings
from wattgale.functions.columns import named_aggregates, union_all, with_columns
from wattgale.functions.numbers import finite, round_half_even
from wattgale.operators.intervals import join_days


def build_loss_table(by: Sequence[str] = (), **perils: DataFrame) -> DataFrame:
    """Union daily regional losses into one loss table, using each keyword as the peril name."""
    return union_all(
        losses.selectExpr(*by, f"'{peril}' AS peril", "region_id", "day", "loss")
        for peril, losses in perils.items()
    )


def _join_losses_to_events(losses: DataFrame, events: DataFrame) -> DataFrame:
    """Add each peril's total loss and number of loss days within each event's date range."""
    daily = losses.groupBy("peril", "day").agg(F.sum("loss").alias("loss"))
    aggs = {peril: f"sum(loss) FILTER (WHERE peril = '{peril}')" for peril in PERILS}
    aggs |= {f"{peril}_days": f"count_if(peril = '{peril}')" for peril in PERILS}
    totals = (
        join_days(daily, events, "start_day", "end_day")
        .groupBy("event_id")
        .agg(*named_aggregates(**aggs))
    )
    return events.join(totals, "event_id", "left").fillna(0, list(aggs))


def compute_event_losses(loss_units: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the uncalibrated storm index and flood units of each observed event.

    A day shared by overlapping events counts towards each of them.
    """
    return _join_losses_to_events(loss_units, events).selectExpr(
        "event_id",
        "name",
        "storm AS storm_index",
        "bigint(flood) AS flood_units",
        "storm_days",
        "flood_days",
    )


def filter_calibration_events(events: DataFrame) -> DataFrame:
    """Return the events whose wind claims are used to calibrate storm losses."""
    return events.filter("fits = 'storm'").filter(finite("wind_claims"))


def compute_calibration_scales(
    loss_units: DataFrame,
    events: DataFrame,
    settings: ModelSettings = MODEL_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute pounds per unit of storm index and per flood warning, along with the underlying totals.

    Storms are scaled to the wind claims of the calibration events. Floods are then scaled to the remainder of the
    calibration year's total. A scale is null if its divisor is 0. `is_valid` is true only if both scales are positive.
    """
    year = settings.calibration_year
    events = filter_calibration_events(events)
    storms_in_events = join_days(
        loss_units.filter("peril = 'storm'"), events, "start_day", "end_day", on=by
    )
    terms = union_all(
        [
            events.selectExpr(*by, "'claims' AS term", "wind_claims AS amount"),
            storms_in_events.selectExpr(*by, "'events' AS term", "loss AS amount"),
            loss_units.filter(f"year(day) = {year}").selectExpr(
                *by, "peril AS term", "loss AS amount"
            ),
        ]
    )
    sum_template = "coalesce(sum(amount) FILTER (WHERE term = '{}'), 0)"
    return (
        terms.groupBy(*by)
        .agg(
            *named_aggregates(
                **{
                    term: sum_template.format(term)
                    for term in ("claims", "events", *PERILS)
                }
            )
        )
        .selectExpr(
            *by,
            "claims AS wind_claims",
            "events AS event_index",
            "try_divide(claims, events) AS storm_scale",
            f"if(storm_scale > 0, storm_scale * storm, 0) AS storm_{year}",
            f"bigint(flood) AS warnings_{year}",
            f"try_divide(double({settings.calibration_total}) - storm_{year}, flood) AS flood_scale",
            "(storm_scale > 0 AND flood_scale > 0) IS TRUE AS is_valid",
        )
    )


def calibrate_losses(
    loss_units: DataFrame, scales: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Convert a loss table to pounds, dropping perils whose scale is null or not positive."""
    factors = scales.selectExpr(
        *by, "stack(2, 'storm', storm_scale, 'flood', flood_scale) AS (peril, scale)"
    )
    with_scales = loss_units.join(factors.filter("scale > 0"), [*by, "peril"])
    return with_scales.selectExpr(
        *by, "peril", "region_id", "day", "loss * scale AS loss"
    )


def backtest(
    losses: DataFrame,
    events: DataFrame,
    good_range: tuple[float, float] = (0.75, 1.33),
    off_range: tuple[float, float] = (0.5, 2),
) -> DataFrame:
    """Compute each event's ratio of modelled loss to observed claims, and grade the rounded ratio good, off or bad."""
    modelled = _join_losses_to_events(losses, events).selectExpr(
        "event_id",
        "name",
        "role",
        "claims",
        "storm AS model_storm",
        "flood AS model_flood",
        "storm + flood AS model",
    )
    ratio = col("ratio")
    verdict = (
        when(ratio.between(*good_range), "good")
        .when(ratio.between(*off_range), "off")
        .when(ratio.isNotNull(), "bad")
    )
    return with_columns(
        modelled, ratio=round_half_even("try_divide(model, claims)", 2)
    ).withColumn("verdict", verdict)
