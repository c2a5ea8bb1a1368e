"""Test rebuilding a warehouse from a small synthetic archive that includes deliberately malformed files."""

import json

import pytest

from tests import feeds
from tests.feeds import NOW, national
from tests.support import parse_ts, make_df, collect_sorted
from wattgale.domain import SOURCES
from wattgale.plans.imports import ArchiveImporter
from wattgale.plans.rebuild import WarehouseRebuilder
from wattgale.plans.warehouse import Warehouse


def output(month: int, *megawatts: int) -> str:
    records = [
        {"DATETIME": f"2024-0{month}-02T10:00:00", "GAS": mw} for mw in megawatts
    ]
    return json.dumps({"result": {"records": records}})


FILES = {
    1: ("megawatts/2024-01-01.json", "2024-03-01", output(1, 1)),
    2: ("megawatts/2024-01-01.json", "2024-03-01", output(1, 2, 2)),
    3: ("_unsettled/megawatts/2024-01-01.json", "2024-04-01", output(1, 3)),
    4: ("megawatts/2024-02-01.json", "2024-05-01", '{"result": {"records": ['),
    5: ("megawatts/2024-02-01.json", "2024-04-01", output(2, 5)),
    6: ("megawatts/2024-03-01.json", "2024-05-01", output(3)),
    7: ("_unsettled/megawatts/2024-04-01.json", "2024-05-01", output(4, 7)),
    8: ("megawatts/2024-06-01.json", "2024-07-01", output(6, 8)),
    9: (
        "national/2024-05-03.json",
        "2024-06-01",
        json.dumps(national(("2024-05-04T10:00Z", 9, 9))),
    ),
    10: ("national/2024-05-17.json", "2024-06-20", json.dumps(national())),
    11: ("capacity/2019-01-01.json", "2024-01-01", '{"adequacy": []}'),
}


def test_rebuild_restores_final_files_per_source_and_lists_remaining_windows_to_fetch(
    spark, tmp_path
):
    rows = [
        (file_id, 1, path, parse_ts(modified), body)
        for file_id, (path, modified, body) in FILES.items()
    ]
    files_df = make_df(spark, "archive_files", [*rows, (12, 2, "notes.txt", NOW, "")])
    importer = ArchiveImporter(spark, f"{tmp_path}/tables")
    warehouse = Warehouse(
        spark, f"{tmp_path}/store", ["generation", "national_intensity"]
    )
    rebuilder = WarehouseRebuilder(
        importer, warehouse, make_df(spark, "grid_regions", feeds.REGIONS)
    )

    def run_rebuild(sources=SOURCES) -> tuple[list, list, list]:
        rebuilder.run(files_df, NOW, sources)
        months_df = rebuilder.states.read().filter(
            "grid_id = 1 AND source = 'megawatts' AND year(window_start) = 2024"
        )
        processed_files = collect_sorted(
            importer.files().filter("status <> 'ignored'"), "file_id"
        )
        states = [
            row[1:]
            for row in collect_sorted(months_df, "window_start", "state", "file_id")
        ]
        return (
            states,
            [file_id for (file_id,) in processed_files],
            collect_sorted(warehouse.read()["generation"], "int(mw)"),
        )

    unavailable_states = [("missing", None)] * 2 + [("unsettled", None)] * 2
    assert run_rebuild(["national"]) == (
        [("ignored", 2), ("ignored", 4), ("ignored", 6), *unavailable_states],
        [9, 10],
        [],
    )
    expected = (
        [("restored", 2), ("broken", 4), ("restored", 6), *unavailable_states],
        [2, 4, 6, 9, 10],
        [(2,), (2,)],
    )
    assert run_rebuild() == expected
    ledger_before = collect_sorted(warehouse.ledger.read())
    assert (
        run_rebuild() == expected
        and collect_sorted(warehouse.ledger.read()) == ledger_before
    )

    restored_df = rebuilder.states.read().exceptAll(rebuilder.to_fetch.read())
    assert collect_sorted(restored_df, "file_id") == [(2,), (6,), (9,)]
    assert collect_sorted(
        rebuilder.to_fetch.read().filter("state = 'broken'"), "file_id"
    ) == [(4,), (10,)]
    assert (
        collect_sorted(rebuilder.to_fetch.read().filter("source = 'capacity'"), "state")
        == [("unsettled",)] * 2
    )
    with pytest.raises(ValueError, match="tides"):
        run_rebuild(["tides"])
