"""Test the loss operators on small synthetic histories."""

from datetime import timedelta

import numpy as np
import pytest

from tests import feeds
from tests.support import parse_ts, day, make_df, collect_sorted
from wattgale.domain import ModelSettings
from wattgale.operators import calibration, floods, history, severity, storms
from wattgale.plans.hazards import Hazards
from wattgale.plans.loss_model import LossModel
from wattgale.sources.tables import SCHEMAS, Tables

GUSTS_SCHEMA = "region_id BIGINT, site_id BIGINT, day DATE, gust_ms DOUBLE"
SETTINGS = ModelSettings(
    range(2020, 2024), range(2022, 2024), calibration_total=1000.0, sampled_years=13_000
)


def losses(spark, *rows):
    schema = "peril STRING, region_id BIGINT, day DATE, loss DOUBLE"
    return make_df(
        spark,
        schema,
        [
            (peril, region_id, day(date_str), loss)
            for peril, region_id, date_str, loss in rows
        ],
    )


def events(spark, *rows):
    """Build a DataFrame of observed events from (start day, end day, claims, wind claims) tuples."""
    event_rows = [
        (event_id, "", day(start), day(end), *claims, "storm", "")
        for event_id, (start, end, *claims) in enumerate(rows)
    ]
    return make_df(spark, "loss_events", event_rows)


@pytest.fixture(scope="module")
def portfolio(spark):
    return make_df(spark, "grid_regions", feeds.REGIONS).filter(
        "properties IS NOT NULL"
    )


def test_gust_parsing_rejects_misaligned_arrays_and_invalid_readings(spark):
    days = [
        "2020-01-01",
        "2020-01-01",
        "2020-02-30",
        None,
        "2020-01-02",
        "2020-01-03",
        "2020-01-04",
    ]
    array_pairs = [
        (days, [1.0, 1.0, 2.0, 3.0, None, float("nan"), float("-inf")]),
        (days, [1.0]),
        (None, [1.0]),
    ]
    rows = [
        (site_id, 1, {"time": times, "wind_gusts_10m_max": gusts})
        for site_id, (times, gusts) in enumerate(array_pairs)
    ]
    feed_df = make_df(spark, "gust_feed", [*rows, (3, 1, None)])
    assert (
        collect_sorted(storms.parse_gust_readings(feed_df))
        == [(1, 0, day("2020-01-01"), 1.0)] * 2
    )
    assert collect_sorted(storms.rejected_gusts(feed_df), "site_id") == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("unit", [1.0, 3.6])
def test_storm_losses_require_gusts_above_positive_threshold_in_any_unit(
    spark, portfolio, unit
):
    readings = {
        1: [10.0] * 200 + [20.0, 15.0],
        2: [0.0] * 200 + [30.0],
        3: [10.0] * 200 + [20.0],
    }
    rows = [
        (region_id, 1, day("2020-01-01"), gust * unit)
        for region_id, values in readings.items()
        for gust in values
    ]
    gusts_df = make_df(spark, GUSTS_SCHEMA, rows)
    losses_df = storms.storm_losses(
        storms.damaging_gusts(gusts_df, storms.compute_gust_thresholds(gusts_df)),
        portfolio,
        powers=[2, 3],
    )
    assert collect_sorted(losses_df, "power", "region_id", "readings", "loss") == [
        (2, 1, 2, 1250),
        (3, 1, 2, 1125),
    ]


def test_approx_thresholds_are_within_rank_tolerance(spark):
    values = np.random.default_rng(2).gamma(4, 3, 60_000)
    site_ids = np.minimum(np.arange(len(values)) % 7, 2)
    gusts_df = make_df(
        spark,
        GUSTS_SCHEMA,
        [(1, int(site_id), None, value) for site_id, value in zip(site_ids, values)],
    ).repartition(16)
    estimates = storms.approx_gust_thresholds(gusts_df).collect()
    assert sorted(row.scope for row in estimates) == ["region", "site", "site", "site"]
    for row in estimates:
        group_values = (
            values if row.site_id is None else values[site_ids == row.site_id]
        )
        assert row.readings == len(group_values)
        assert (group_values <= row.threshold).mean() == pytest.approx(0.98, abs=0.001)


def test_retired_code_falls_back_to_most_common_region_for_its_prefix(spark):
    area_rows = [
        ("011A", 5),
        ("011B", 3),
        ("022A", 7),
        ("022B", 7),
        ("022C", 1),
        ("022D", None),
        ("033A", None),
    ]
    areas_df = make_df(spark, "code STRING, region_id BIGINT", area_rows)
    messages = [
        (code, "Flood Warning")
        for code in ("011A", "011A", "011X", "022D", "033A", " 011A", None)
    ]
    messages += [
        ("022C", warning_type)
        for warning_type in (
            "severe FLOOD warning",
            "Flood Warning ",
            "Flood Alert",
            None,
        )
    ]
    rows = [
        {"issued": parse_ts("2020-01-01 23:59"), "code": code, "type": warning_type}
        for code, warning_type in messages
    ]
    warnings_df = make_df(
        spark, "flood_warnings", [*rows, {"code": "022C", "type": "Flood Warning"}]
    )
    assert collect_sorted(floods.resolve_regions(warnings_df, areas_df)) == [
        ("011A", 5, "code", 2),
        ("011X", 3, "prefix", 1),
        ("022C", 1, "code", 5),
        ("022D", 7, "prefix", 1),
    ]
    assert collect_sorted(
        floods.flood_losses(warnings_df, areas_df), "region_id", "loss"
    ) == [(1, 1), (3, 1), (5, 2), (7, 1)]


def test_calibrated_losses_match_claims_and_annual_total(spark):
    unscaled_df = losses(
        spark,
        ("storm", 1, "2021-12-31", 1.0),
        ("storm", 2, "2022-01-02", 2.0),
        ("storm", 1, "2022-01-03", 50.0),
        ("storm", 1, "2023-03-01", 4.0),
        ("flood", 1, "2023-03-01", 6.0),
    )
    events_df = events(
        spark,
        ("2021-12-31", "2022-01-02", 400.0, 300.0),
        ("2022-01-02", "2022-01-02", 100.0, 200.0),
        ("2023-03-01", "2023-03-01", 8000.0, None),
        ("2023-03-02", "2022-02-28", 0.0, None),
    )
    scales_df = calibration.compute_calibration_scales(unscaled_df, events_df, SETTINGS)
    assert collect_sorted(scales_df) == [(500, 5, 100, 400, 6, 100, True)]
    backtest_df = calibration.backtest(
        calibration.calibrate_losses(unscaled_df, scales_df), events_df
    )
    assert collect_sorted(backtest_df, "event_id", "model", "ratio", "verdict") == [
        (0, 300, 0.75, "good"),
        (1, 200, 2.0, "off"),
        (2, 1000, 0.12, "bad"),
        (3, 0, None, None),
    ]


def test_peril_with_invalid_scale_has_no_losses(spark):
    unscaled_df = losses(
        spark, ("storm", 1, "2023-03-01", 4.0), ("flood", 1, "2023-03-01", 5.0)
    )
    for events_df, expected_scales, valid_peril in (
        (events(spark), (0, 0, None, 0, 5, 200, False), "flood"),
        (
            events(spark, ("2023-03-01", "2023-03-01", 1.0, 2000.0)),
            (2000, 4, 500, 2000, 5, -200, False),
            "storm",
        ),
    ):
        scales_df = calibration.compute_calibration_scales(
            unscaled_df, events_df, SETTINGS
        )
        assert collect_sorted(scales_df) == [expected_scales]
        assert collect_sorted(
            calibration.calibrate_losses(unscaled_df, scales_df), "peril"
        ) == [(valid_peril,)]


def test_years_are_zero_filled_only_within_record_period(spark, portfolio):
    losses_df = losses(
        spark,
        ("storm", 1, "2019-06-01", 999.0),
        ("storm", 1, "2020-06-01", 8.4),
        ("storm", 3, "2020-06-02", 8.4),
        ("flood", 1, "2021-06-01", 999.0),
        ("flood", 2, "2022-06-01", 7.6),
    )
    annual_df = history.annual_losses(losses_df, portfolio, SETTINGS)
    assert annual_df.count() == 12
    assert collect_sorted(annual_df.filter("loss > 0")) == [
        ("flood", 2022, 2, 7.6, 3.8),
        ("storm", 2020, 1, 8.4, 2.1),
    ]
    assert collect_sorted(history.loss_history(losses_df, portfolio, SETTINGS)) == [
        (2020, 8.4, None, 8.4, False),
        (2021, 0, None, 0, False),
        (2022, 0, 7.6, 7.6, True),
        (2023, 0, 0, 0, False),
    ]
    top_days_df = history.worst_days(losses_df, count=2)
    assert collect_sorted(top_days_df) == [
        (1, day("2019-06-01"), 999, 1),
        (2, day("2020-06-01"), 8.4, 1),
    ]


def test_tail_fit_requires_twenty_losses_and_one_exceedance(spark):
    samples = {
        1: range(1, 20),
        2: [5] * 20,
        3: range(1, 21),
        4: [1] * 90 + [10**power for power in range(1, 11)],
    }
    rows = [
        ("storm", region_id, str(day("2020-01-01") + timedelta(offset)), float(loss))
        for region_id, sample in samples.items()
        for offset, loss in enumerate(sample)
    ]
    scopes_df = make_df(
        spark, "region_id BIGINT", [(region_id,) for region_id in samples]
    )
    models_df = severity.build_loss_models(losses(spark, *rows), scopes_df, SETTINGS)
    assert collect_sorted(
        severity.fit_tails(models_df),
        "region_id",
        "threshold",
        "excesses",
        "fitted_shape > 1",
        "shape",
    ) == [
        (3, pytest.approx(18.1), 2, False, -1),
        (4, pytest.approx(1.9), 10, True, 0.9),
    ]


def test_model_without_hazard_data_logs_invalid_scales_and_returns_zeros(spark, caplog):
    empty_dfs = {name: make_df(spark, name, []) for name in SCHEMAS}
    tables = Tables(
        spark,
        frames=empty_dfs
        | {"grid_regions": make_df(spark, "grid_regions", feeds.REGIONS)},
    )
    model = LossModel(Hazards(tables), SETTINGS)
    assert collect_sorted(model.portfolio_risk) == [
        (4000, 0, 0, 0, 0, None, None, 0, 0, 0, 0, 0)
    ]
    assert "storm_scale is None" in caplog.text and "flood_scale is None" in caplog.text
    assert collect_sorted(
        model.region_risk, "region_id", "eal", "cost_rank", "rp200"
    ) == [(1, 0, 1, 0), (2, 0, 2, 0)]
    assert collect_sorted(
        model.sample(model.portfolio_models), "sim_year", "total_loss"
    ) == [(n, 0) for n in range(1, 13_001)]
    assert (
        collect_sorted(model.sensitivity, "eal", "rp200", "change_pct")
        == [(0, 0, None)] * 6
    )
