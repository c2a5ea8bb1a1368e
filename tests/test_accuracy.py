"""Tests for forecast accuracy and fuel share reconciliation, using synthetic rows."""

from decimal import Decimal

import pytest

from tests.support import parse_ts, day, make_df, collect_sorted
from wattgale.domain import FACTS
from wattgale.operators import accuracy


def test_scores_only_half_hours_with_both_forecast_and_actual(spark):
    rows = [
        (20240331, 100, 97),
        (20240301, 0, 4),
        (20240315, None, 500),
        (20240401, 7, None),
    ]
    national_df = make_df(
        spark, "date_key INT, forecast INT, actual INT", rows
    ).selectExpr("*", "1L AS grid_id")
    assert collect_sorted(accuracy.compute_forecast_accuracy(national_df)) == [
        (1, day("2024-03-01"), 3, 2, 50.5, -0.5, 3.5, pytest.approx(12.5**0.5)),
        (1, day("2024-04-01"), 1, 0, None, None, None, None),
    ]


def test_reconciliation_excludes_storage_and_periods_with_non_positive_total_output(
    spark,
):
    def make_fact_df(fact_name: str, value_column: str, rows: list[tuple]):
        keys = (
            {
                "period_start_utc": parse_ts(f"2024-05-02 {hour:02}:00"),
                "fuel_id": fuel_id,
            }
            for hour, fuel_id, _ in rows
        )
        common_fields = {"grid_id": 1, "date_key": 20240502}
        records = [
            common_fields | key | {value_column: Decimal(row[2])}
            for key, row in zip(keys, rows)
        ]
        return make_df(spark, FACTS[fact_name].schema, records)

    wind, imports, gas, storage = 1, 6, 8, 10
    shares = [
        (1, wind, 70),
        (1, gas, 30),
        (1, storage, 5),
        (2, wind, 110),
        (3, wind, 40),
    ]
    generation = [
        (1, wind, 30),
        (1, wind, 30),
        (1, imports, 20),
        (1, storage, 900),
        (2, wind, 25),
        (2, imports, -5),
    ]
    generation += [(3, wind, "0.1"), (3, gas, "0.2"), (3, imports, "-0.3")]
    joined_df = accuracy.join_reported_and_metered_shares(
        make_fact_df("national_mix", "share_pct", shares),
        make_fact_df("generation", "mw", generation),
    )
    assert collect_sorted(accuracy.reconcile_mix(joined_df)) == [
        (1, 2024, wind, 2, 1, 0, 90.0, 100.0, 10.0, 15.0),
        (1, 2024, imports, 0, 0, 2, None, None, None, None),
        (1, 2024, gas, 0, 1, 0, None, None, None, None),
    ]
