import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import parse_ts, make_df, collect_sorted
from wattgale.session import run_in_parallel, locked_cached_property
from wattgale.sources.publishing import format_for_dashboard, write_json
from wattgale.sources.storage import (
    SnapshotTable,
    children,
    exists,
    materialise,
    materialise_result,
    scratch_folder,
    get_scratch_root,
    scratch_scope,
)


def test_failed_write_leaves_previous_snapshot_readable(spark, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/numbers", "id BIGINT")
    with pytest.raises(FileNotFoundError, match="never been written"):
        table.read()
    assert collect_sorted(table.read_or_empty()) == []
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stopped')) AS id")
        )
    assert collect_sorted(table.read()) == [(0,), (1,)]
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted(table.read()) == [(10,), (11,)]
    assert len(table.outdated()) == 2 and table.current() not in table.outdated()


def test_materialise_writes_to_shared_checkpoint_dir(spark):
    files = materialise(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    outer_folder = scratch_folder(spark, "outer")
    with scratch_scope(spark):
        inner_folders = [
            scratch_folder(spark, "inner"),
            *run_in_parallel(spark, [lambda: scratch_folder(spark, "threaded")]),
        ]
        assert all(exists(spark, folder) for folder in inner_folders)
    assert exists(spark, outer_folder) and not any(
        exists(spark, folder) for folder in inner_folders
    )


def test_materialise_result_keeps_result_and_deletes_intermediates(spark):
    existing_folders = set(children(spark, get_scratch_root(spark)))
    result_df = materialise_result(
        spark,
        lambda: materialise(spark.range(3), "step").selectExpr("id * 2 AS n"),
        "result",
    )
    assert [
        name.split("-")[0]
        for name in set(children(spark, get_scratch_root(spark))) - existing_folders
    ] == ["result"]
    assert collect_sorted(result_df) == [(0,), (2,), (4,)]


@pytest.mark.parametrize(
    "master",
    ["yarn", "spark://host:7077", "k8s://https://host", "local-cluster[2,1,1024]"],
)
def test_local_disk_scratch_fallback_is_rejected_on_a_cluster(
    spark, monkeypatch, tmp_path, master
):
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, default=None: conf.get(key, default)
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert get_scratch_root(spark) == f"file:{tmp_path}/_scratch"
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(spark, "refused")
    conf["spark.checkpoint.dir"] = "/mounted/everywhere/"
    assert get_scratch_root(spark) == "/mounted/everywhere"


def test_dashboard_records_keep_nulls_and_write_midnight_columns_as_dates(
    spark, tmp_path
):
    rows = [
        (1 / 3, parse_ts("2024-03-10"), parse_ts("2024-03-10")),
        (None, None, parse_ts("2024-03-10 02:30")),
    ]
    formatted_df = format_for_dashboard(
        make_df(spark, "share DOUBLE, first TIMESTAMP_NTZ, last TIMESTAMP_NTZ", rows)
    )
    write_json(formatted_df, f"{tmp_path}/out")
    lines = [
        line
        for path in Path(tmp_path, "out").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert sorted(map(json.loads, lines), key=lambda record: record["last"]) == [
        {"share": 0.3333, "first": "2024-03-10", "last": "2024-03-10T00:00:00"},
        {"share": None, "first": None, "last": "2024-03-10T02:30:00"},
    ]


def test_locked_cached_property_is_computed_once_across_parallel_jobs(spark):
    class Plan:
        runs = 0

        @locked_cached_property
        def rows(self):
            self.runs += 1
            return spark.range(5).count()

    plan = Plan()
    assert run_in_parallel(spark, [lambda: plan.rows] * 4) == [5] * 4
    assert plan.runs == 1
