import json

from tests import feeds
from tests.support import collect_sorted
from wattgale import cli

REGIONS_CSV = "region_id,region_name,country,is_aggregate,tariff_letter,properties,flood_coverage\n1,Up,N,false,A,9,\n"


def test_synthetic_archive_is_imported_loaded_and_blocked_by_quality_checks(
    spark, tmp_path, capsys
):
    (tmp_path / "raw/carbon").mkdir(parents=True)
    (tmp_path / "raw/carbon/2018-05-11.json").write_text(
        json.dumps(feeds.national(("2018-05-12T10:00Z", 1, 2)))
    )
    (tmp_path / "regions.csv").write_text(REGIONS_CSV)
    tables_arg = f"--tables={tmp_path}/tables"
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    now_arg = "--now=2018-05-26"

    def run_cli(*args):
        return cli.main(args, spark)

    assert (
        run_cli("import", f"--archive={tmp_path}/raw", tables_arg)
        == cli.EXIT_NEEDS_ATTENTION
    )
    for _ in range(2):
        assert (
            run_cli(
                "import",
                f"--archive={tmp_path}/raw",
                "--alias=carbon=national",
                tables_arg,
            )
            == 0
        )
        assert (
            run_cli(
                "import-table",
                "--table=grid_regions",
                f"--files={tmp_path}/regions.csv",
                tables_arg,
            )
            == 0
        )
    assert run_cli("load", tables_arg, warehouse_arg, now_arg) == 0
    assert run_cli("status", warehouse_arg, f"--report={tmp_path}/status") == 0
    assert collect_sorted(
        spark.read.json(f"{tmp_path}/status"), "source", "windows", "fact_rows"
    ) == [("national", 1, 1)]
    assert run_cli("plan-fetch", warehouse_arg, now_arg, "--grids=2") == 0
    row_count, report_dir = (
        capsys.readouterr().out.splitlines()[-1].split(" rows written to ")
    )
    assert (
        int(row_count)
        == spark.read.json(report_dir).count()
        == 2 * (2 + 2 + 3 + 1 + 1 + 113) - 1
    )
    fetch_plan = collect_sorted(
        spark.read.json(report_dir).filter("fetch_order = 1"),
        "grid_id",
        "source",
        "window_start",
    )
    assert fetch_plan == [(1, "national", "2018-05-25"), (2, "national", "2018-05-11")]
    assert run_cli("check", warehouse_arg, now_arg) == cli.EXIT_NEEDS_ATTENTION
    assert "capacity_incomplete,generation_empty" in capsys.readouterr().out

    rebuilt_warehouse_arg = f"--warehouse={tmp_path}/rebuilt"
    archive_args = (f"--archive={tmp_path}/raw", "--alias=carbon=national")
    assert (
        run_cli(
            "rebuild",
            *archive_args,
            tables_arg,
            rebuilt_warehouse_arg,
            "--now=2018-06-02",
            f"--report={tmp_path}/to-fetch",
        )
        == 0
    )
    fetch_plan = spark.read.json(f"{tmp_path}/to-fetch").filter("source = 'national'")
    assert collect_sorted(fetch_plan, "window_start", "state") == [
        ("2018-05-25", "unsettled")
    ]
    assert (
        run_cli("score-forecasts", rebuilt_warehouse_arg, f"--report={tmp_path}/errors")
        == run_cli("reconcile", rebuilt_warehouse_arg)
        == 0
    )
    assert collect_sorted(spark.read.json(f"{tmp_path}/errors"), "month", "bias") == [
        ("2018-05-01", -1.0)
    ]
