"""Tests for the shuffles and sorts that a load performs before writing, using synthetic downloads."""

import re
from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import feeds
from tests.feeds import NOW, download_row, regional_row
from tests.support import day, collect_sorted
from wattgale.plans import facts as feed_facts
from wattgale.plans import layout
from wattgale.plans.warehouse import Warehouse

NEW_YEAR = "2024-01-01T10:00"


def steps(df, capsys) -> list[str]:
    """Return the Exchange, Sort and Generate operators after the last broadcast join, in execution order."""
    df.explain("formatted")
    plan_after_joins = capsys.readouterr().out.rpartition(") BroadcastHashJoin")[2]
    return re.findall(
        r"^\(\d+\) (Exchange|Sort|Generate)\b", plan_after_joins, re.MULTILINE
    )


def test_regional_mix_is_shuffled_and_sorted_once_before_exploding_fuels(spark, capsys):
    operators = steps(
        feeds.facts(spark, feeds.healthy_grid(1)).arranged("regional_mix"), capsys
    )
    assert operators[operators.index("Exchange") :] == ["Exchange", "Sort", "Generate"]


@pytest.mark.parametrize("grids", [3, 12])
def test_partition_count_scales_with_number_of_readings(spark, monkeypatch, grids):
    monkeypatch.setattr(feed_facts, "READINGS_PER_TASK", 2)
    downloads = [
        download_row(grid_id, "regional", "2024-01-01", grid=grid_id)
        for grid_id in range(grids)
    ]
    records = [
        regional_row(grid_id, NEW_YEAR, region_id, mix=[("gas", 1.0)])
        for grid_id in range(grids)
        for region_id in (1, 2)
    ]
    mix_df = feeds.facts(spark, downloads=downloads, regional_feed=records).arranged(
        "regional_mix"
    )
    assert mix_df.rdd.getNumPartitions() == grids


def test_deduplicates_across_overlapping_windows_spanning_two_years(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed_facts, "READINGS_PER_TASK", 1)
    windows = [("2023-12-01", 40), ("2023-12-05", 2), ("2024-01-01", 7)]
    downloads = [
        download_row(download_id, "regional", *window)
        for download_id, window in enumerate(windows, 1)
    ]
    records = [
        regional_row(
            3, "2024-01-03T00:00", 1, mix=[("coal", -999.94), ("gas", 999.95)]
        ),
        regional_row(1, NEW_YEAR, 1, mix=[("wind", 5.0), ("gas", 1.15)]),
        regional_row(
            3, NEW_YEAR, 1, mix=[("wind", 7.0), ("wind", 1e6), None, (None, 2.0)]
        ),
    ]
    warehouse = Warehouse(spark, str(tmp_path), facts=["regional_mix"])
    original_conf = spark.conf.getAll
    warehouse.log_and_load(
        feeds.tables(spark, downloads=downloads, regional_feed=records), NOW
    )
    actual = collect_sorted(
        warehouse.read()["regional_mix"], "fuel_id", "string(share_pct)", "window_start"
    )
    assert actual == [
        (*share, day("2024-01-01")) for share in [(1, "7.0"), (8, "1.2"), (9, "-999.9")]
    ]
    (path,) = Path(tmp_path).glob("regional_mix/load=*/window_year=2024/*.parquet")
    assert pq.ParquetFile(path).read()["fuel_id"].to_pylist() == [1, 8, 9]
    assert spark.conf.getAll == original_conf


def test_write_settings_are_restored_only_after_last_concurrent_load(spark):
    original_conf = spark.conf.getAll
    first_context = layout.write_settings(spark)
    second_context = layout.write_settings(spark)
    with ExitStack() as stack:
        with first_context:
            stack.enter_context(second_context)
            load_conf = spark.conf.getAll
        assert spark.conf.getAll == load_conf != original_conf
    assert spark.conf.getAll == original_conf


def test_concurrent_output_file_writers_stay_enabled_after_load(spark):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.unset(conf_key)
    with layout.write_settings(session):
        value_during_load = session.conf.get(conf_key)
    assert session.conf.get(conf_key) == value_during_load != "0"


@pytest.mark.parametrize("fact", ["regional_intensity", "prices"])
def test_deduplication_and_year_partitioning_share_one_shuffle(spark, capsys, fact):
    assert (
        steps(feeds.facts(spark, feeds.healthy_grid(1)).arranged(fact), capsys).count(
            "Exchange"
        )
        == 1
    )


def test_generation_is_sorted_before_exploding_fuels(spark, capsys):
    operators = steps(
        feeds.facts(spark, feeds.healthy_grid(1)).arranged("generation"), capsys
    )
    assert operators[operators.index("Exchange") :] == [
        "Exchange",
        "Sort",
        "Generate",
        "Generate",
    ]


def test_repartitioned_prices_use_decimal_rounding_and_keep_first_rate(
    spark, monkeypatch
):
    monkeypatch.setattr(feed_facts, "READINGS_PER_TASK", 1)
    rates = [1.0005, -1.0005, 9999.9994, 0.1 + 0.2, 1e-9]
    downloads = [
        download_row(1, "prices", "2023-12-20"),
        download_row(2, "prices", "2024-01-01"),
    ]
    valid_range = ("2023-01-01", "2025-01-01")
    records = [
        feeds.price_row(
            1,
            1,
            "A",
            [(f"2024-01-01T1{hour}:00", rate) for hour, rate in enumerate(rates)],
            "V1",
            valid_range,
        ),
        feeds.price_row(2, 2, "A", [(NEW_YEAR, 50.0)], "V2", valid_range),
    ]
    prices_df = feeds.facts(spark, downloads=downloads, price_feed=records).arranged(
        "prices"
    )
    actual = collect_sorted(
        prices_df, "half_hour DIV 2", "string(price_p_kwh)", "product_code"
    )
    assert actual == [
        (*price, "V1")
        for price in enumerate(["1.001", "-1.001", "9999.999", "0.300", "0.000"], 10)
    ]


def test_compaction_sorts_regional_mix_before_exploding_and_preserves_rows_per_window(
    spark, tmp_path, monkeypatch, capsys
):
    warehouse = Warehouse(spark, str(tmp_path), facts=["regional_mix"])
    written_dfs = {}
    original_write = layout.write
    for download_id, start in ((1, "2023-12-30"), (2, "2024-01-01")):
        records = [
            regional_row(
                download_id,
                NEW_YEAR,
                1,
                mix=[("wind", download_id + 0.1), ("storage", -0.3)],
            )
        ]
        downloads = [download_row(download_id, "regional", start, 7)]
        warehouse.log_and_load(
            feeds.tables(spark, downloads=downloads, regional_feed=records), NOW
        )
    rows_before = collect_sorted(warehouse.read()["regional_mix"])
    monkeypatch.setattr(
        layout,
        "write",
        lambda df, path: original_write(written_dfs.setdefault(path, df), path),
    )
    warehouse.compact()
    assert (
        len(rows_before) == 4
        and collect_sorted(warehouse.read()["regional_mix"]) == rows_before
    )
    (settled_df,) = (df for path, df in written_dfs.items() if path.endswith("settled"))
    assert steps(settled_df, capsys)[-2:] == ["Sort", "Generate"]
