"""Tests for the shuffle width and task sizing of loads and exports, using synthetic downloads."""

import re

import pytest

from tests import feeds
from tests.feeds import NOW, download_row
from tests.support import day, make_df, collect_sorted
from wattgale.domain import FUELS
from wattgale.functions.packing import pack_columns, unpack_columns
from wattgale.plans import daily, export, layout
from wattgale.plans.warehouse import Warehouse
from wattgale.sources.publishing import ReleaseStore

SPLIT = "spark.sql.files.maxPartitionBytes"
PARTITION = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def get_last_shuffle_columns(df, capsys) -> set[str]:
    """Return the input columns of the plan's last shuffle, asserting that it co-locates each grid and year."""
    df.explain("formatted")
    columns, partitioning = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", capsys.readouterr().out
    )[-1]
    assert partitioning.startswith(("hashpartitioning(run_year", "SinglePartition"))
    return set(re.findall(r"(\w+)#\d+", columns))


def test_packing_round_trips_small_integers_and_nulls_in_every_column(spark):
    values = [None, -32767, -9999, -1, 0, 1, 1000, 1023, 1024, 9999, 32767]
    columns = [f"c{i}" for i in range(len(values))]
    rotated_rows = [(*values[i:], *values[:i]) for i in range(len(values))]
    df = make_df(spark, ", ".join(f"{name} INT" for name in columns), rotated_rows)
    unpacked_df = unpack_columns(pack_columns(df, columns).repartition(2), columns)
    assert unpacked_df.dtypes == df.dtypes and collect_sorted(
        unpacked_df
    ) == collect_sorted(df)


def test_regional_mix_fuels_are_shuffled_as_three_packed_columns(spark, capsys):
    columns = get_last_shuffle_columns(
        feeds.facts(spark, feeds.healthy_grid(1)).arranged("regional_mix"), capsys
    )
    assert columns.isdisjoint(FUELS) and columns >= {"low_0", "low_1", "high_0"}


def test_export_uses_small_partitions_and_scales_partition_count_with_readings(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    observed_confs = set()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    tables = feeds.tables(session, *map(feeds.healthy_grid, (1, 2, 3)))
    facts = daily.bring_up_to_date(tables, Warehouse(session, str(tmp_path)), NOW)
    original_conf = session.conf.getAll
    conf_keys = (
        SPLIT,
        PARTITION,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    monkeypatch.setattr("wattgale.plans.warehouse.READINGS_PER_TASK", 1)
    monkeypatch.setattr(
        export,
        "write_json",
        lambda df, folder: observed_confs.add(tuple(map(session.conf.get, conf_keys))),
    )
    export.publish(
        facts,
        export.run_all_checks(facts, NOW),
        ReleaseStore(session, f"{tmp_path}/published"),
        NOW,
    )
    assert (
        observed_confs == {(str(2**24), str(2**24), "6")}
        and session.conf.getAll == original_conf
    )


def test_write_settings_lower_but_never_raise_partition_sizes(spark):
    session = spark.newSession()
    session.conf.set(SPLIT, "1MB")
    session.conf.set(PARTITION, "1g")
    with layout.write_settings(session):
        assert (session.conf.get(SPLIT), session.conf.get(PARTITION)) == (
            str(2**20),
            str(2**24),
        )


@pytest.mark.parametrize("fact", ["national_intensity", "national_mix"])
def test_national_facts_are_shuffled_only_as_whole_documents(spark, capsys, fact):
    columns = get_last_shuffle_columns(
        feeds.facts(spark, feeds.healthy_grid(1)).arranged(fact), capsys
    )
    assert "period_start_utc" not in columns


def test_national_facts_are_deduplicated_across_windows_overlapping_a_year_boundary(
    spark, monkeypatch
):
    monkeypatch.setattr("wattgale.plans.facts.READINGS_PER_TASK", 1)
    period_start = "2024-01-01T10:00"

    def make_mix_body(*shares) -> dict:
        entries = [{"fuel": fuel, "perc": share} for fuel, share in shares]
        return {
            "data": [
                {"from": period_start, "generationmix": entries},
                {"from": period_start},
                None,
            ]
        }

    downloads = [
        download_row(
            1, "generation", "2023-12-25", 14, make_mix_body(("wind", 7), ("gas", 1))
        ),
        download_row(
            2, "generation", "2024-01-01", 14, make_mix_body(("wind", 5), ("gas", 2))
        ),
        download_row(
            3, "national", "2023-12-25", 14, feeds.national((period_start, 30))
        ),
        download_row(
            4,
            "national",
            "2024-01-01",
            14,
            feeds.national(("soon", 1), (period_start, 40)),
        ),
    ]
    facts = feeds.facts(spark, downloads=downloads)
    latest_window_start = day("2024-01-01")
    shares = collect_sorted(
        facts.arranged("national_mix"), "fuel_id", "share_pct", "window_start"
    )
    assert shares == [(1, 7, latest_window_start), (8, 2, latest_window_start)]
    assert collect_sorted(
        facts.arranged("national_intensity"), "forecast", "window_start"
    ) == [(30, latest_window_start)]


def test_prices_are_shuffled_as_arrays_and_invalid_rates_keep_their_position(
    spark, capsys
):
    ten_am = "2024-05-02T10:00"
    eleven_am = "2024-05-02T11:00"
    rates = [
        None,
        (ten_am, None),
        (ten_am, 1e9),
        (None, 1.0),
        (eleven_am, float("nan")),
        (ten_am, 2.0),
        (eleven_am, 3.0),
        (ten_am, 4.0),
    ]
    facts = feeds.facts(
        spark,
        downloads=[download_row(1, "prices")],
        price_feed=[feeds.price_row(1, 1, "A", rates)],
    )
    prices_df = facts.arranged("prices")
    assert get_last_shuffle_columns(prices_df, capsys).isdisjoint(
        {"period_start_utc", "rates"}
    )
    assert collect_sorted(prices_df, "hour(period_start_utc)", "price_p_kwh") == [
        (10, 2),
        (11, 3),
    ]
