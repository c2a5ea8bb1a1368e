"""Streaming tests for revisions, late data, restarts and replayed micro-batches, using synthetic rows."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import feeds
from tests.feeds import NOW, download_row, national, regional_row
from tests.support import parse_ts, day, make_df, collect_sorted, unreadable
from wattgale.plans.imports import ArchiveImporter
from wattgale.plans.warehouse import Warehouse
from wattgale.sources.tables import Tables
from wattgale.streaming import flood_counts, live_share, refresh


def delete_checkpoint_commit(checkpoint: str, batch_id: int) -> None:
    """Simulate a crash after a micro-batch was processed but before it was committed to the checkpoint."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        Path(checkpoint, "commits", name).unlink()


def test_latest_revision_is_kept_regardless_of_arrival_order(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    checkpoint = f"{tmp_path}/progress"

    def ingest_batch(*downloads):
        if downloads:
            make_df(spark, "downloads", list(downloads)).write.parquet(
                landing, mode="append"
            )
        warehouse = Warehouse(
            spark, f"{tmp_path}/warehouse", facts=["national_intensity"]
        )
        refresh.refresh_warehouse(
            landing, checkpoint, feeds.tables(spark), warehouse, NOW
        )
        facts = warehouse.read()
        return collect_sorted(facts.windows, "download_id"), collect_sorted(
            facts["national_intensity"], "forecast"
        )

    def make_revision(revision):
        return download_row(
            revision,
            "national",
            body=national(("2024-05-02T10:00Z", revision, None)),
            loaded="2024-06-21",
        )

    initial_scratch_paths = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
    assert ingest_batch(make_revision(2), download_row(9, "tides")) == ([(2,)], [(2,)])
    assert ingest_batch(make_revision(3)) == ([(3,)], [(3,)])
    delete_checkpoint_commit(checkpoint, 1)
    assert ingest_batch() == ([(3,)], [(3,)])
    assert ingest_batch(make_revision(1)) == ([(3,)], [(3,)])
    assert (
        set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
        == initial_scratch_paths
    )


def test_micro_batch_reads_only_its_own_import_and_writes_ledger_once(spark, tmp_path):
    importer = ArchiveImporter(spark, f"{tmp_path}/tables")
    warehouse = Warehouse(spark, f"{tmp_path}/store", ["generation"])
    tables = Tables(spark, importer.folder)

    def import_file(file_id: int, month: int, mw: int) -> Path:
        body = json.dumps(
            {
                "result": {
                    "records": [{"DATETIME": f"2024-0{month}-02T10:00:00", "GAS": mw}]
                }
            }
        )
        file_row = (file_id, 1, f"megawatts/2024-0{month}-01.json", NOW, body)
        importer.add(make_df(spark, "archive_files", [file_row]), NOW.date())
        return max(tmp_path.glob("tables/arrivals/*"))

    def refresh_from_import(import_dir: Path) -> tuple[list, int]:
        with unreadable(
            path
            for path in tmp_path.glob("tables/arrivals/*/*/*.parquet")
            if import_dir not in path.parents
        ):
            refresh.refresh_warehouse(
                tables.imported_downloads(),
                f"{tmp_path}/progress",
                tables,
                warehouse,
                NOW,
            )
        return collect_sorted(warehouse.read()["generation"], "int(mw)"), len(
            warehouse.ledger.sealed()
        )

    assert refresh_from_import(import_file(1, 3, 10)) == ([(10,)], 1)
    assert refresh_from_import(import_file(2, 4, 20)) == ([(10,), (20,)], 2)
    assert refresh_from_import(import_file(3, 3, 30)) == ([(20,), (30,)], 3)

    (uncommitted_dir := import_file(4, 5, 40)).joinpath("_SEALED").unlink()
    with pytest.raises(StreamingQueryException, match="import 4 has not finished"):
        refresh.refresh_warehouse(
            tables.imported_downloads(), f"{tmp_path}/progress", tables, warehouse, NOW
        )
    assert import_file(4, 5, 40) != uncommitted_dir
    refresh.refresh_warehouse(
        tables.imported_downloads(), f"{tmp_path}/progress", tables, warehouse, NOW
    )
    assert collect_sorted(warehouse.read()["generation"], "int(mw)") == [
        (20,),
        (30,),
        (40,),
    ]


def test_late_record_does_not_overwrite_newer_share(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    checkpoint = f"{tmp_path}/progress"
    table = live_share.get_share_table(spark, f"{tmp_path}/shares")

    def ingest_batch(*records):
        make_df(spark, "regional_feed", list(records)).write.parquet(
            landing, mode="append"
        )
        live_share.update_shares(landing, checkpoint, table)
        return collect_sorted(table.read(), "region_id", "download_id", "clean_pct")

    ten_am = "2024-05-02T10:00Z"
    eleven_am = "2024-05-02T11:00Z"
    assert ingest_batch(
        regional_row(
            1,
            eleven_am,
            1,
            mix=[
                None,
                ("wind", 30.0),
                ("wind", 90.0),
                ("solar", float("nan")),
                ("imports", 40.0),
            ],
        ),
        regional_row(1, ten_am, 2, mix=None),
        regional_row(1, "n/a", 3),
        regional_row(1, ten_am, None),
    ) == [(1, 1, 50.0), (2, 1, 0.0)]
    delete_checkpoint_commit(checkpoint, 0)
    late_record = regional_row(5, ten_am, 1, mix=[("wind", 99.0)])
    assert ingest_batch(
        late_record,
        regional_row(2, ten_am, 2, mix=[("hydro", 2.0), ("imports", 100.0)]),
    ) == [(1, 1, 50.0), (2, 2, 200.0)]


def test_late_warnings_are_counted_and_batch_replay_is_idempotent(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    checkpoint = f"{tmp_path}/progress"
    table = flood_counts.get_count_table(spark, f"{tmp_path}/counts")
    areas_df = make_df(spark, "code STRING, region_id BIGINT", [("011A", 4)])

    def ingest_batch(*messages):
        rows = [
            {"issued": parse_ts(issued), "code": "011A", "type": warning_type}
            for issued, warning_type in messages
        ]
        make_df(spark, "flood_warnings", rows).write.parquet(landing, mode="append")
        flood_counts.update_counts(landing, checkpoint, areas_df, table)

    ingest_batch(
        ("2024-01-05 09:00", "Flood Warning"), ("2024-01-05 09:00", "Flood Warning")
    )
    delete_checkpoint_commit(checkpoint, 0)
    ingest_batch(
        ("2024-01-05 03:00", "SEVERE FLOOD WARNING"),
        ("2007-07-20 12:00", "Flood Warning"),
    )
    assert collect_sorted(table.read().drop("batch_id")) == [
        (4, day("2007-07-20"), 1, 0, parse_ts("2007-07-20 12:00")),
        (4, day("2024-01-05"), 3, 1, parse_ts("2024-01-05 09:00")),
    ]
