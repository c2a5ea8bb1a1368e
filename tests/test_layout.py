"""Tests for mart scans and shuffles on a freshly loaded synthetic warehouse, where grid 2's data ends years early."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import feeds
from tests.support import collect_sorted
from wattgale.operators import joins
from wattgale.plans import daily
from wattgale.plans.catalog import register_views
from wattgale.plans.marts import Marts
from wattgale.plans.warehouse import Warehouse
from wattgale.session import configured

YEARS = {1: range(2018, 2025), 2: range(2018, 2021)}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    batches = []
    for grid_id, years in YEARS.items():
        for year in years:
            base_id, start, timestamp = (
                100 * year + 10 * grid_id,
                f"{year}-05-01",
                f"{year}-05-02T10:00",
            )
            sources = enumerate(("regional", "weather", "prices", "megawatts"), base_id)
            batches.append(
                {
                    "downloads": [
                        feeds.download_row(download_id, source, start, grid=grid_id)
                        for download_id, source in sources
                    ],
                    "regional_feed": [
                        feeds.regional_row(
                            base_id, period_start, 1, mix=[("wind", 60.0)]
                        )
                        for period_start in (timestamp, f"{start}T00:00")
                    ],
                    "weather_feed": [
                        feeds.weather_row(base_id + 1, 1, [timestamp], [12.0])
                    ],
                    "price_feed": [
                        feeds.price_row(
                            base_id + 2,
                            1,
                            "A",
                            [(timestamp, 20.0)],
                            valid=(start, "2030-01-01"),
                        )
                    ],
                    "megawatt_feed": [
                        feeds.megawatts_row(base_id + 3, f"{timestamp}:00", wind="300")
                    ],
                }
            )
    history_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("history")))
    daily.bring_up_to_date(feeds.tables(spark, *batches), history_warehouse, feeds.NOW)
    return history_warehouse


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_first_shuffle_keys(df, fact: str) -> list[set[str]]:
    """Return the partitioning keys of the first shuffle after each scan of the given fact table."""

    def walk_plan(node, keys):
        if node.nodeName() == "Exchange":
            keys = set(re.findall(r"(\w+)#\d+", node.outputPartitioning().toString()))
        if node.nodeName().startswith("Scan parquet") and f"/{fact}/" in str(
            node.relation().location().rootPaths()
        ):
            yield keys
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i), keys)

    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan(), None))


def test_files_are_sorted_by_grid_and_time(warehouse):
    files = list(
        Path(warehouse.root).glob("regional_mix/load=*/window_year=*/*.parquet")
    )
    assert {path.parent.name for path in files} == {
        f"window_year={year}" for year in YEARS[1]
    }
    for path in files:
        keys = [
            (row["grid_id"], row["period_start_utc"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert keys == sorted(keys)


def test_trailing_12_month_marts_prune_other_year_partitions(
    spark, warehouse, tmp_path, capsys
):
    root = shutil.copytree(warehouse.root, tmp_path / "copy")
    # Corrupt the partitions that should be pruned, so that reading them fails the test.
    for fact in ("regional_mix", "prices", "weather"):
        for year in (2018, 2021, 2022):
            for path in root.glob(f"{fact}/*/window_year={year}/*.parquet"):
                path.write_bytes(b"not Parquet")
    half_hour_df = Marts(Warehouse(spark, str(root)).read()).region_half_hour
    actual = collect_sorted(
        half_hour_df.filter("price = 20 AND wind_speed_100m = 12"),
        "grid_id",
        "year(period_start_utc)",
    )
    assert actual == [(1, 2024), (2, 2020)]
    half_hour_df.explain("formatted")
    plan = capsys.readouterr().out
    grid_2_filter_pattern = r"PartitionFilters: .*window_year#\d+ IN \(2019,2020\).*\nPushedFilters: .*grid_id,2\)"
    assert len(re.findall(grid_2_filter_pattern, plan)) == 3


def test_no_half_hourly_fact_is_shuffled_by_grid_alone_even_without_broadcasts(
    warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    marts = Marts(warehouse.read())
    for fact in ("regional_mix", "regional_intensity"):
        assert get_first_shuffle_keys(marts.region_summary, fact) == [
            {"grid_id", "date_key", "region_id"}
        ]
    assert "period_start_utc" not in get_physical_plan(marts.region_summary)
    for mart in (
        marts.region_summary,
        marts.region_half_hour,
        marts.area_prices,
        marts.annual_mix,
    ):
        assert not re.search(
            r"hashpartitioning\(grid_id#\d+L, \d+\)", get_physical_plan(mart)
        )


def test_half_hour_wind_join_shuffles_by_week_without_fuel_columns(
    spark, warehouse, capsys
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        Marts(warehouse.read()).region_half_hour.explain("formatted")
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", capsys.readouterr().out
    )
    ((columns, keys),) = (
        (columns, keys) for columns, keys in shuffles if "clean_pct" in columns
    )
    assert keys.startswith("hashpartitioning(week") and "nuclear" not in columns


def test_half_hourly_views_reuse_regional_mix_scan(spark, warehouse, capsys):
    views = ["region_half_hour", "region_profile", "wind_bands"]
    register_views(warehouse, feeds.NOW, views)

    def count_scans(view_names: list[str]) -> int:
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            spark.sql(
                " UNION ALL ".join(f"SELECT grid_id FROM {name}" for name in view_names)
            ).explain("formatted")
        return len(re.findall(r"ReadSchema: .*share_pct", capsys.readouterr().out))

    assert count_scans(views) == count_scans(views[:1]) > 0
