"""Test each data quality check against synthetic data that violates it."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests import feeds
from tests.support import parse_ts, make_df, collect_sorted
from wattgale.domain import CAPACITY_BASES, FACTS, FUEL_IDS
from wattgale.operators import constraints, quality
from wattgale.plans import audit


def make_fact_row(time: str, **values) -> dict:
    ts = parse_ts(f"2024-05-01 {time}")
    return {"grid_id": 1, "period_start_utc": ts, "hour_start_utc": ts, **values}


@pytest.fixture(scope="module")
def faulty(spark):
    mix_totals = {"00:00": "97.9", "00:30": "98", "01:00": "102", "01:30": "102.1"}
    rows_by_table = {
        "national_intensity": [
            make_fact_row("00:00", forecast=-1, actual=1001),
            make_fact_row("00:30"),
            make_fact_row("02:00", actual=5),
        ],
        "national_mix": [
            make_fact_row(time, share_pct=Decimal(total))
            for time, total in mix_totals.items()
        ],
        "regional_intensity": [
            *[make_fact_row("00:00", intensity=1000)] * 18,
            make_fact_row("00:30", intensity=1001),
        ],
        "regional_mix": [],
        "weather": [*[make_fact_row("00:00")] * 15, *[make_fact_row("01:00")] * 16],
        "prices": [
            make_fact_row("00:00", price_p_kwh=Decimal(price))
            for price in ("-100", "500", "500.001")
        ],
        "generation": [
            make_fact_row("00:00", fuel_id=FUEL_IDS[fuel], mw=Decimal(-1))
            for fuel in ("gas", "storage", "imports")
        ],
        "capacity": [
            make_fact_row("00:00", technology="Solar", basis=basis)
            for basis in (*CAPACITY_BASES, "actual")
        ],
    }
    tables = {
        name: make_df(spark, FACTS[name].schema, rows)
        for name, rows in rows_by_table.items()
    }
    return tables | {"pending": make_df(spark, "grid_id BIGINT", [(1,), (1,)])}


def test_checks_count_failures_for_invalid_and_empty_grids(spark, faulty):
    checks = [
        *quality.build_blocking_checks(),
        *quality.build_warning_checks(feeds.NOW),
    ]
    results_df = quality.run_checks(
        checks, faulty, make_df(spark, "grid_id BIGINT", [(1,), (2,)])
    )
    failures_by_check = {}
    for name, _, failures in collect_sorted(
        results_df, "check_name", "grid_id", "failures"
    ):
        failures_by_check.setdefault(name, []).append(failures)
    assert failures_by_check == {
        "pending_loads": [2, 0],
        "national_empty": [0, 1],
        "intensity_range": [2, 0],
        "price_range": [1, 0],
        "generation_empty": [0, 1],
        "capacity_incomplete": [3, 4],
        "national_gaps": [2, None],
        "generation_gaps": [0, None],
        "late_actuals": [1, 0],
        "negative_generation": [1, 0],
        "mix_total": [2, 0],
        "region_coverage": [1, 0],
        "weather_coverage": [1, 0],
        "price_coverage": [1, 0],
    }


def test_incomplete_periods_report_actual_and_expected_values(faulty):
    assert collect_sorted(
        quality.find_incomplete_periods(faulty), "check_name", "found", "expected"
    ) == [
        ("mix_total", 97.9, 100),
        ("mix_total", 102.1, 100),
        ("price_coverage", 3, 14),
        ("region_coverage", 1, 18),
        ("weather_coverage", 16, 15),
    ]


def test_quality_gate_fails_only_on_positive_blocking_failure_count(spark):
    results = [
        (1, "b", True, 1),
        (1, "a", False, 2),
        (2, "b", True, None),
        (2, "a", False, 3),
        (3, "b", True, -1),
    ]
    schema = "grid_id INT, check_name STRING, is_blocking BOOLEAN, failures INT"
    gate_df = quality.quality_gate(make_df(spark, schema, results))
    assert collect_sorted(gate_df) == [
        (1, 0, 1, 1, "a,b", False),
        (2, 1, 0, 1, "a", True),
        (3, 1, 0, 0, "", True),
    ]


def test_gaps_span_month_and_year_boundaries(spark):
    timestamps = [
        "2023-11-30 23:30",
        *(f"2023-12-01 {time}" for time in ("00:00", "00:00", "00:59", "02:00")),
        "2024-02-01",
    ]
    fact_df = make_df(
        spark,
        "grid_id INT, period_start_utc TIMESTAMP_NTZ",
        [(1, parse_ts(ts)) for ts in timestamps],
    )
    assert collect_sorted(
        quality.find_gaps({"generation": fact_df}), "gap_start", "gap_end", "missing"
    ) == [
        (parse_ts("2023-12-01 01:29"), parse_ts("2023-12-01 02:00"), 1),
        (parse_ts("2023-12-01 02:30"), parse_ts("2024-02-01"), 62 * 48 - 5),
    ]


def test_constraint_report_counts_violations_per_rule(spark):
    ts = "2024-05-02T10:00"
    invalid_rows = {
        "downloads": [feeds.download_row(1, "tides")],
        "regional_feed": [
            feeds.regional_row(102, "n/a", None),
            *[feeds.regional_row(102, ts, 77)] * 2,
        ],
        "price_feed": [feeds.price_row(104, 2, "Z", [None, (ts, None), (ts, 1.0)])],
        "weather_feed": [feeds.weather_row(103, 2, [ts] * 4, [1.0] * 4)],
        "megawatt_feed": [feeds.megawatts_row(105, f"{ts}:00", gas="1")],
    }
    report_df = audit.check_constraints(
        feeds.facts(spark, feeds.healthy_grid(1), invalid_rows)
    )
    assert dict(collect_sorted(report_df, "rule", "violations")) == {
        "source_allowed": 1,
        "region_filled": 1,
        "region_allowed": 2,
        "letter_allowed": 1,
        "price_filled": 2,
        "generation_key": 1,
        "weather_key": 3,
        "capacity_key": 0,
    }


@pytest.mark.parametrize(
    ("second", "message"),
    [
        ((1, "Solar", 2030, "target", "other", 2), "repeated key"),
        ((1, "Solar", 2030, "wish", "other", 2), "unknown basis"),
        ((1, "Solar", 2029, "actual", "other", None), "capacity.capacity_mw is null"),
    ],
)
def test_constraint_violation_fails_job(spark, second, message):
    capacity_df = make_df(
        spark,
        FACTS["capacity"].schema,
        [(1, "Solar", 2030, "target", "plan", 1), second],
    )
    with pytest.raises(PySparkException, match=message):
        constraints.enforce_constraints(capacity_df, FACTS["capacity"]).collect()
