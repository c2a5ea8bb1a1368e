"""Lifecycle tests for the persisted warehouse, using synthetic downloads."""

import shutil
from pathlib import Path

import pytest

from tests import feeds
from tests.feeds import NOW, download_row, healthy_grid, national, regional_row
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    published,
    collect_sorted,
)
from wattgale.operators import dimensions, inventory
from wattgale.plans import daily, export
from wattgale.plans.catalog import register_views, summarize_views
from wattgale.plans.marts import Marts
from wattgale.plans.warehouse import Warehouse
from wattgale.queries.warehouse import compact_warehouse
from wattgale.sources.publishing import ReleaseStore

MAY = "2024-05-02T10:00Z"
APRIL = "2024-04-02T10:00Z"


def load_rows(warehouse: Warehouse, **rows_by_table) -> None:
    tables = feeds.tables(warehouse.spark, **rows_by_table)
    warehouse.log(tables["downloads"])
    warehouse.load(tables, NOW)


def read_forecasts(warehouse: Warehouse) -> list[int]:
    return [
        forecast
        for (forecast,) in collect_sorted(
            warehouse.read()["national_intensity"], "forecast"
        )
    ]


def test_read_raises_when_warehouse_root_does_not_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, f"{tmp_path}/elsewhere").read()


def test_regional_mart_raises_when_warehouse_is_not_set_up(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), facts=["regional_intensity"])
    load_rows(
        warehouse,
        downloads=[download_row(1, "regional")],
        regional_feed=[regional_row(1, MAY, 1)],
    )
    with pytest.raises(FileNotFoundError, match="dim_region"):
        Marts(warehouse.read()).region_intensity_rank.collect()


def test_reload_replaces_only_its_window_and_failed_reload_keeps_existing_rows(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), facts=["national_intensity"])
    first_batch = [
        download_row(
            1, "national", body=national((MAY, 1, 1), ("2024-05-03T10:00Z", 2, 2))
        ),
        download_row(2, "national", "2024-04-01", 30, national((APRIL, 3, 3))),
        download_row(3, "national", body=national((MAY, 4, 4)), grid=2),
    ]
    load_rows(warehouse, downloads=first_batch)
    snapshot_df = warehouse.read()["national_intensity"]

    second_batch = [
        download_row(4, "national", body=national((MAY, 5, 5))),
        download_row(5, "national", body="<html>", grid=2),
    ]
    load_rows(warehouse, downloads=second_batch)
    assert read_forecasts(warehouse) == [3, 4, 5]
    assert collect_sorted(warehouse.read()["pending"], "download_id", "failure") == [
        (5, "unreadable")
    ]
    assert snapshot_df.count() == 4

    load_rows(warehouse, downloads=first_batch + second_batch)
    assert read_forecasts(warehouse) == [3, 4, 5]

    warehouse.compact()
    for folder in warehouse.unused_folders():
        shutil.rmtree(folder)
    assert read_forecasts(warehouse) == [3, 4, 5]
    partition_paths = {
        path.name.split("-")[-1]: str(path)
        for path in Path(tmp_path, "national_intensity").glob("load=*")
    }
    stored_forecasts = {
        suffix: collect_sorted(spark.read.parquet(folder), "forecast")
        for suffix, folder in partition_paths.items()
    }
    assert stored_forecasts == {"settled": [(3,), (5,)], "open": [(4,)]}

    load_rows(
        warehouse,
        downloads=[download_row(6, "national", body=national((MAY, 6, 6)), grid=2)],
    )
    assert read_forecasts(warehouse) == [3, 5, 6]
    assert (
        collect_sorted(warehouse.ledger.read(), "loaded_at", "failure")
        == [(NOW, None)] * 3
    )


def test_uncommitted_load_is_invisible_and_empty_reload_clears_both_facts(
    spark, tmp_path
):
    fact_names = ["regional_intensity", "regional_mix"]
    warehouse = Warehouse(spark, str(tmp_path), facts=fact_names)
    records = [
        regional_row(1, MAY, 1, mix=[("wind", 1.0), ("gas", 2.0)]),
        regional_row(2, MAY, 1, mix=[("gas", 1.0)]),
    ]
    downloads = [download_row(1, "regional"), download_row(2, "regional", grid=2)]
    tables = feeds.tables(spark, downloads=downloads, regional_feed=records)

    def get_row_counts():
        facts = Warehouse(spark, str(tmp_path), facts=fact_names).read()
        return [facts[name].count() for name in (*fact_names, "pending")]

    warehouse.log(tables["downloads"])
    partial_load = warehouse.begin_load(tables)
    partial_load.write(["regional_intensity"])
    with pytest.raises(RuntimeError, match="regional_mix"):
        partial_load.commit(NOW)
    assert get_row_counts() == [0, 0, 2]
    warehouse.load(tables, NOW)
    assert get_row_counts() == [2, 3, 0]
    load_rows(warehouse, downloads=[download_row(3, "regional")], regional_feed=records)
    assert get_row_counts() == [1, 1, 0]


def test_commit_fails_after_concurrent_ledger_update(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), facts=["national_intensity"])
    tables = feeds.tables(
        spark, downloads=[download_row(1, "national", body=national((MAY, 1, 1)))]
    )
    warehouse.log(tables["downloads"])
    stale_load = warehouse.begin_load(tables)
    stale_load.write(warehouse.fact_names)
    load_rows(
        warehouse, downloads=[download_row(2, "national", body=national((MAY, 2, 2)))]
    )
    with pytest.raises(RuntimeError, match="changed by another job"):
        stale_load.commit(NOW)
    assert read_forecasts(warehouse) == [2]


def test_window_stays_pending_while_its_download_is_missing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), facts=["national_intensity"])
    warehouse.log(
        feeds.tables(spark, downloads=[download_row(1, "national")])["downloads"]
    )
    warehouse.load(feeds.tables(spark), NOW)
    assert collect_sorted(warehouse.read()["pending"], "download_id", "failure") == [
        (1, None)
    ]


def test_backfill_loads_settled_windows_and_quarantines_rejected_rows(spark, tmp_path):
    downloads = [
        download_row(1, "prices"),
        download_row(2, "prices", grid=2, fetched="2024-05-20"),
    ]
    records = [
        feeds.price_row(1, 2, "?", []),
        *(feeds.price_row(download_id, 1, "A", [(MAY, 1.0)]) for download_id in (1, 2)),
    ]
    warehouse = Warehouse(spark, str(tmp_path), facts=["prices"])
    daily.backfill(
        feeds.tables(spark, downloads=downloads, price_feed=records), warehouse, NOW
    )
    assert collect_sorted(warehouse.read()["prices"], "grid_id") == [(1,)]
    assert collect_sorted(warehouse.read()["pending"], "grid_id") == [(2,)]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/rejected/prices"),
        "download_id",
        "tariff_letter",
    ) == [(1, "?")]


@pytest.fixture(scope="module")
def two_days(spark, tmp_path_factory):
    """Run the daily job twice and return the warehouse, the release store and both reports.

    The second run adds revised generation for grids 1 and 2, a malformed download for grid 2, and a new grid 3.
    """
    root = tmp_path_factory.mktemp("daily")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    releases = ReleaseStore(spark, f"{root}/published")
    initial_inputs = (
        healthy_grid(1),
        healthy_grid(2),
        {"downloads": [download_row(900, "tides")]},
    )
    incremental_input = {
        "downloads": [
            download_row(901, "megawatts"),
            download_row(902, "megawatts", grid=2),
            download_row(903, "national", body="<html>", grid=2),
            download_row(904, "weather", grid=3),
        ],
        "megawatt_feed": [
            feeds.megawatts_row(n, "2024-05-02T10:00:00", wind="100", gas="100")
            for n in (901, 902)
        ],
    }
    reports = []
    for inputs in (initial_inputs, (*initial_inputs, incremental_input)):
        report_df = daily.run_daily(
            feeds.tables(spark, *inputs), warehouse, releases, NOW
        )
        reports.append(collect_sorted(report_df.drop("warnings", "projected_pct")))
    return warehouse, releases, reports


def test_daily_report_reflects_quality_gate(two_days):
    _, _, (first_report, second_report) = two_days
    assert first_report == [
        (1, 8, 21, 0, True, 35, 75.0),
        (2, 7, 21, 0, True, 35, 75.0),
    ]
    assert second_report == [
        (1, 8, 21, 0, True, 35, 50.0),
        (2, 7, 21, 1, False, 0, 75.0),
        (3, 1, 0, 3, False, 0, None),
    ]


def test_blocked_grid_keeps_last_successful_export(two_days):
    _, releases, _ = two_days
    on_track = {record["grid_id"]: record for record in published(releases, "on_track")}
    assert {grid_id: record["clean_l12m"] for grid_id, record in on_track.items()} == {
        1: 50.0,
        2: 75.0,
    }
    assert (
        on_track[2]["last_period_utc"] == "2024-05-02T10:00:00"
        and on_track[2]["recent_pace"] is None
    )
    assert published(releases, "meta") == [{"exported_at": "2024-07-01T06:00:00Z"}]
    assert all(published(releases, name) for name in export.DATASETS)


def test_published_records_are_sorted_by_key_within_each_grid(two_days):
    records = published(two_days[1], "capacity")
    for grid_id in (1, 2):
        keys = [
            (row["technology"], row["basis"], row["year"])
            for row in records
            if row["grid_id"] == grid_id
        ]
        assert len(keys) == 12 and keys == sorted(keys)


def test_registered_views_can_be_queried_with_sql(spark, two_days):
    register_views(two_days[0], NOW, marts=["annual_mix"])
    join_query = """SELECT fuel, double(mw), day_name
                FROM generation JOIN dim_fuel USING (fuel_id) JOIN dim_date USING (date_key)
                WHERE grid_id = 1 AND is_clean"""
    assert collect_sorted(spark.sql(join_query)) == [("wind", 100.0, "Thu")]
    assert collect_sorted(spark.sql("SELECT DISTINCT clean_pct FROM annual_mix")) == [
        (50.0,)
    ]
    timestamp_df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-31 23:30:00' AS utc")
    assert collect_sorted(
        timestamp_df, "local_date_key(utc)", "local_half_hour(utc)"
    ) == [(20240401, 1)]
    failed_checks_query = "SELECT check_name FROM data_checks WHERE grid_id = 2 AND is_blocking AND failures > 0"
    assert collect_sorted(spark.sql(failed_checks_query)) == [("pending_loads",)]
    assert collect_sorted(
        spark.sql("SELECT grid_id FROM quality_gate WHERE may_export")
    ) == [(1,)]


def test_summarize_views_reports_counts_for_every_grid(spark, two_days):
    marts = ["annual_mix", "capacity_gw"]
    register_views(two_days[0], NOW, marts)
    # Grid 1 fails three coverage checks, and grid 2 has a pending load as well. Grid 3 has no rows in three fact tables.
    expected = {
        "annual_mix": [(2, None), (2, None), (0, None)],
        "capacity_gw": [(12, None), (12, None), (0, None)],
        "data_checks": [(14, 3), (14, 4), (14, 3)],
        "quality_gate": [(1, 0), (1, 1), (1, 1)],
    }
    actual = collect_sorted(
        summarize_views(spark, marts), "view_name", "grid_id", "row_count", "failing"
    )
    assert actual == [
        (view, grid_id, *counts)
        for view, grid_counts in expected.items()
        for grid_id, counts in enumerate(grid_counts, 1)
    ]


def test_ledger_row_counts_match_fact_tables_without_scanning_them(two_days):
    facts = two_days[0].read()
    assert collect_sorted(facts.row_counts) == collect_sorted(
        inventory.count_rows_per_window(facts)
    )
    scanned_files = (
        Marts(facts).warehouse_summary.inputFiles() + facts.row_counts.inputFiles()
    )
    assert not any("load=" in path for path in scanned_files)


def test_dimension_attributes_are_validated_stored_and_preserved_by_default_set_up(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), facts=[])
    tables = feeds.tables(spark, healthy_grid(1))
    fuels_df = dimensions.build_fuel_dimension(spark).selectExpr(
        "*", "upper(fuel) AS name", "'Any' AS category", "true AS is_renewable"
    )

    def make_points_df(*rows):
        return make_df(
            spark,
            "point_id INT, name STRING, is_offshore BOOLEAN, latitude DOUBLE",
            list(rows),
        )

    with pytest.raises(ValueError, match="point_id is unique; name is given; latitude"):
        warehouse.set_up(
            tables,
            fuels_df,
            make_points_df((7, "Bank", True, 99.0), (7, None, False, None)),
        )
    assert not any(tmp_path.iterdir())

    warehouse.set_up(tables, fuels_df, make_points_df((7, "Bank", True, 54.5)))
    assert collect_sorted(warehouse.stored_tables()["dim_weather_point"]) == [
        (7, "Bank", None, True, 54.5, None)
    ]
    warehouse.set_up(tables)
    stored_tables = warehouse.stored_tables()
    facts = feeds.facts(spark, healthy_grid(1))
    dimension_dfs = stored_tables["dim_fuel"], stored_tables["dim_weather_point"]
    usage_df = dimensions.summarize_member_usage(
        *dimension_dfs, facts["generation"], facts["weather"]
    )
    assert collect_sorted(
        usage_df.where("member_id IN (1, 7)"),
        "dimension",
        "member_id",
        "name",
        "fact_rows",
        "mean_value",
    ) == [
        ("fuel", 1, "WIND", 1, 300.0),
        ("fuel", 7, "OTHER", 0, None),
        ("weather_point", 1, None, 1, 12.0),
        ("weather_point", 7, "Bank", 0, None),
    ]


def test_compaction_removes_only_superseded_rows(spark, data_dir):
    report = compact_warehouse(spark, data_dir).toArrow()
    expected = run_reference_sql("compacted_rows", data_dir)
    compared_columns = ["grid_id", "fact", "row_count", "failed_windows"]
    assert_same_rows(report.select(compared_columns), expected.select(compared_columns))
    report_pdf = report.to_pandas()
    assert (report_pdf.stored_rows_after == report_pdf.row_count).all()
    assert ((report_pdf.files_after > 0) == (report_pdf.row_count > 0)).all()
    assert (
        (report_pdf.stored_rows_before - report_pdf.stored_rows_after).sum()
        == sum(expected["replaced_rows"].to_pylist())
        > 0
    )
