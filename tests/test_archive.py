"""Tests that synthetic raw files in each publisher's format are imported into the expected tables."""

import json
import os
from datetime import UTC
from pathlib import Path

from tests import feeds
from tests.support import parse_ts, day, make_df, collect_sorted, unreadable
from wattgale.operators import ledger
from wattgale.plans.imports import (
    ArchiveImporter,
    import_hazards,
    summarize_imported_hazards,
)
from wattgale.plans.warehouse import Warehouse
from wattgale.queries.imports import daily_import
from wattgale.sources import archive, hazard_files
from wattgale.sources.tables import Tables

TIME = "2024-05-02T10:00Z"
TODAY = day("2024-07-01")


def save(path: Path, document, modified_at: str = "2024-06-20") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        document if isinstance(document, str) else json.dumps(document, indent=1),
        encoding="utf-8",
    )
    mtime = parse_ts(modified_at).replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))
    return str(path)


def assert_table_equals(spark, actual_df, table_name: str, expected_rows: list) -> None:
    actual_df = actual_df.drop("download_id")
    expected_df = make_df(spark, table_name, expected_rows).drop("download_id")
    assert actual_df.dtypes == expected_df.dtypes
    assert actual_df.collect() == expected_df.collect()


def test_keeps_latest_of_provisional_and_settled_files(spark, tmp_path):
    save(tmp_path / "national/2024-05-03.json", '{"data": ["settled é"]}', "2024-05-30")
    save(
        tmp_path / "_provisional/national/2024-05-03.json",
        '{"data": ["provisional"]}',
        "2024-05-10",
    )
    save(
        tmp_path / "grid=7/output/2024-02-01.json",
        {"result": {"records": []}},
        "2024-03-10 02:30",
    )
    save(tmp_path / "capacity/2019-01-01.json", {"adequacy": []}, "2024-06-20")
    save(tmp_path / "national/notes.json", "{}")
    save(tmp_path / "national/2024-05-04.json", {"data": []})
    save(tmp_path / "weather/2024-08-01.json", [])
    importer = ArchiveImporter(spark, f"{tmp_path}/tables")
    import_log_df = importer.add_folders(
        [str(tmp_path), f"{tmp_path}/_provisional"], TODAY, {"output": "megawatts"}
    )
    assert import_log_df.filter("status = 'ignored'").count() == 3
    downloads_df = Tables(spark, importer.folder)["downloads"]
    latest_df = ledger.get_latest_downloads(downloads_df)
    assert collect_sorted(
        latest_df, "grid_id", "source", "window_end", "fetched_at", "superseded"
    ) == [
        (1, "capacity", day("2024-06-20"), parse_ts("2024-06-20"), 0),
        (1, "national", day("2024-05-17"), parse_ts("2024-05-30"), 1),
        (7, "megawatts", day("2024-03-01"), parse_ts("2024-03-10 02:30"), 0),
    ]
    assert collect_sorted(
        ledger.current_documents(downloads_df, latest_df, "national"), "body"
    ) == [('{"data": ["settled é"]}',)]


def test_parses_documents_into_feed_tables(spark, tmp_path):
    mix = [{"fuel": "gas", "perc": 5}, 7, {"fuel": "coal", "perc": "1,2"}]
    region = {
        "regionid": 3,
        "intensity": {"forecast": 100, "index": "low"},
        "generationmix": mix,
    }
    generation_record = {"DATETIME": TIME, "GAS": 7, "WIND_EMB": "1.5"}
    hourly = feeds.weather_row(0, 2, [TIME], [1.5])["hourly"]
    part = {"product": "V1", "from": "2024-05-01", "to": "2024-06-01"}
    parts = [
        part | {"regions": {"B": [{"from": TIME, "p": 2}], "A": []}},
        part,
        part | {"regions": {"C": []}},
    ]
    save(
        tmp_path / "regional/2024-04-26.json",
        {"data": [0, {"from": TIME, "to": "", "regions": ["n/a", region]}]},
    )
    save(
        tmp_path / "weather/2024-05-01.json",
        [{}, 7, {"hourly": hourly | {"temperature_2m": ["NaN"]}}],
    )
    save(tmp_path / "prices/2024-05-01.json", {"parts": parts})
    save(
        tmp_path / "megawatts/2024-05-01.json",
        {"result": {"records": [None, generation_record]}},
    )
    importer = ArchiveImporter(spark, f"{tmp_path}/tables")
    importer.add_folders([str(tmp_path)], TODAY)
    tables = Tables(spark, importer.folder)
    expected = {
        "regional_feed": [
            feeds.regional_row(0, TIME, 3, mix=[("gas", 5.0), None, ("coal", None)])
        ],
        "weather_feed": [
            {"grid_id": 1, "point_id": 1},
            feeds.weather_row(0, 3, [TIME], [1.5]),
        ],
        "price_feed": [
            feeds.price_row(0, 1, "B", [(TIME, 2.0)]),
            feeds.price_row(0, 2, "A", []),
            feeds.price_row(0, 3, "C", []),
        ],
        "megawatt_feed": [feeds.megawatts_row(0, TIME, gas="7", wind_emb="1.5")],
    }
    for name, rows in expected.items():
        assert_table_equals(spark, tables[name], name, rows)
    assert (
        collect_sorted(tables["downloads"], "body", "compressed_bytes > 0")
        == [(None, True)] * 4
    )
    expected_summary = [
        ("megawatts", 1, 0.0),
        ("prices", 3, 2.0),
        ("regional", 1, 5.0),
        ("weather", 2, 1.5),
    ]
    assert (
        collect_sorted(importer.contents(), "source", "feed_rows", "total")
        == expected_summary
    )


def test_respects_json_types_and_treats_double_encoded_json_as_text(spark, tmp_path):
    region = {
        "regionid": 3,
        "intensity": {"forecast": "100", "index": 7},
        "generationmix": '[{"fuel": "gas"}]',
    }
    generation_record = {
        "DATETIME": 20240502,
        "COAL": True,
        "WIND": {"a": 1},
        "GAS": 1.5e3,
        "SOLAR": "n/a",
        "HYDRO": [1],
    }
    part = {
        "product": 7,
        "from": "2024-05-01",
        "to": "2024-06-01",
        "regions": {"A": "[]"},
    }
    save(
        tmp_path / "regional/2024-04-26.json",
        {"data": [{"regions": ["{oops", json.dumps(region), region]}]},
    )
    save(
        tmp_path / "megawatts/2024-05-01.json",
        {"result": {"records": [generation_record, json.dumps(generation_record)]}},
    )
    save(
        tmp_path / "prices/2024-05-01.json",
        {"parts": [part, part | {"regions": '{"B": []}'}]},
    )
    double_encoded = dict.fromkeys(
        ["national/2024-05-03", "regional/2024-05-03"], {"data": "[]"}
    )
    double_encoded |= {
        "weather/2024-05-01": '"[]"',
        "megawatts/2024-04-01": {"result": '{"records": []}'},
    }
    for name, document in double_encoded.items():
        save(tmp_path / f"{name}.json", document)
    importer = ArchiveImporter(spark, f"{tmp_path}/tables")
    assert (
        importer.add_folders([str(tmp_path)], TODAY)
        .filter("status = 'quarantined'")
        .count()
        == 4
    )
    expected = {
        "regional_feed": [
            feeds.regional_row(0, None, 3, forecast=None, label=None, mix=None)
        ],
        "megawatt_feed": [feeds.megawatts_row(0, None, gas="1500", solar="n/a")],
        "price_feed": [feeds.price_row(0, 1, "A", [], product=None) | {"rates": None}],
    }
    for name, rows in expected.items():
        assert_table_equals(spark, Tables(spark, importer.folder)[name], name, rows)


def test_ignored_file_is_imported_when_its_path_resolves_and_listed_only_once(
    spark, tmp_path
):
    save(
        tmp_path / "raw/output/2024-05-01.json",
        {"result": {"records": [{"GAS": 1}]}},
        "2024-06-01",
    )
    save(tmp_path / "raw/weather/2024-08-01.json", [{}], "2024-06-02")
    save(tmp_path / "raw/weather/2024-05-01.json", [{}], "2024-06-03")
    save(tmp_path / "raw/weather/notes.json", [{}])
    importer = ArchiveImporter(spark, f"{tmp_path}/tables")
    raw_dirs = [f"{tmp_path}/raw"]
    aliases = {"output": "megawatts"}
    assert collect_sorted(importer.add_folders(raw_dirs, TODAY), "status") == [
        ("ignored",)
    ] * 3 + [("imported",)]
    expected_imports = [
        ("megawatts/2024-05-01.json", "imported"),
        ("weather/2024-08-01.json", "imported"),
    ]
    assert (
        collect_sorted(
            importer.add_folders(raw_dirs, day("2024-08-02"), aliases), "path", "status"
        )
        == expected_imports
    )
    assert (
        importer.add_folders(raw_dirs, day("2024-08-02"), aliases).isEmpty()
        and importer.add_folders(raw_dirs, TODAY).isEmpty()
    )
    assert (
        collect_sorted(importer.contents(), "status", "feed_rows")
        == [("ignored", 0)] + [("imported", 1)] * 3
    )
    assert list(Tables(spark, importer.folder).arrivals) == [1, 2]


def test_daily_import_report_handles_price_revision_with_missing_version(
    spark, tmp_path
):
    def make_prices_json(month: int, n_rates: int, **overrides) -> str:
        rates = [
            {"from": f"2024-0{month}-02T1{hour}:00Z", "p": 9} for hour in range(n_rates)
        ]
        part = {
            "product": "V1",
            "from": "2024-01-01",
            "to": "2025-01-01",
            "regions": {"A": rates},
        }
        return json.dumps({"parts": [part, part | {"regions": {"Z": []}} | overrides]})

    previous_files = [
        (1, make_prices_json(1, 1)),
        (2, make_prices_json(2, 2)),
        (3, make_prices_json(3, 3)),
        (4, make_prices_json(4, 4)),
    ]
    new_files = [
        (2, "<html>"),
        (3, make_prices_json(3, 9, to=None)),
        (4, make_prices_json(4, 0)),
        (5, make_prices_json(5, 5)),
        (6, ""),
    ]
    files = [
        (
            file_id,
            1,
            f"prices/2024-0{month}-01.json",
            feeds.NOW if file_id > 4 else parse_ts("2024-06-30 23:59"),
            body,
        )
        for file_id, (month, body) in enumerate(previous_files + new_files, 1)
    ]
    for name, rows in (("archive_files", files), ("grid_regions", feeds.REGIONS)):
        make_df(spark, name, rows).coalesce(1).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert [
        row[3:] for row in collect_sorted(daily_import(spark, str(tmp_path), feeds.NOW))
    ] == [
        (1, 0, 1, "kept", 1, 1, True),
        (1, 1, 2, "kept", 2, 2, True),
        (2, 0, 6, "revised", 3, 3, False),
        (2, 0, 7, "revised", 4, 0, True),
        (1, 0, 8, "added", 0, 5, True),
        (0, 1, None, "kept", 0, 0, False),
    ]


def test_incremental_import_quarantines_malformed_file_and_loads_only_new_batch(
    spark, tmp_path
):
    importer = ArchiveImporter(spark, f"{tmp_path}/tables")
    warehouse = Warehouse(spark, f"{tmp_path}/store", ["generation"])

    def make_generation_doc(month: str, mw: int) -> dict:
        return {
            "result": {
                "records": [{"DATETIME": f"2024-{month}-02T10:00:00", "GAS": mw}]
            }
        }

    def import_and_load() -> tuple[list, list]:
        import_log_df = importer.add_folders([f"{tmp_path}/raw"], TODAY)
        warehouse.log(Tables(spark, importer.folder)["downloads"])
        *previous_batches, _ = sorted(tmp_path.glob("tables/arrivals/*"))
        with unreadable(
            path for batch in previous_batches for path in batch.glob("*/*.parquet")
        ):
            warehouse.load(Tables(spark, importer.folder), feeds.NOW)
        return collect_sorted(
            import_log_df, "month(window_start)", "status"
        ), collect_sorted(warehouse.read()["generation"], "int(mw)")

    for month, mw in (("03", 1), ("04", 2), ("05", 3)):
        save(
            tmp_path / f"raw/megawatts/2024-{month}-01.json",
            make_generation_doc(month, mw),
            "2024-06-20",
        )
    assert import_and_load() == (
        [(3, "imported"), (4, "imported"), (5, "imported")],
        [(1,), (2,), (3,)],
    )

    save(
        tmp_path / "raw/megawatts/2024-04-01.json",
        '{"result": {"records": [',
        "2024-06-21",
    )
    save(
        tmp_path / "raw/megawatts/2024-05-01.json",
        make_generation_doc("05", 30),
        "2024-06-21",
    )
    save(
        tmp_path / "raw/megawatts/2024-06-01.json",
        make_generation_doc("06", 40),
        "2024-06-19",
    )
    assert import_and_load() == (
        [(4, "quarantined"), (5, "imported"), (6, "imported")],
        [(1,), (2,), (30,), (40,)],
    )
    assert collect_sorted(importer.quarantined(), "body") == [
        ('{"result": {"records": [',)
    ]

    assert importer.add_folders([f"{tmp_path}/raw"], TODAY).isEmpty()
    assert Tables(spark, importer.folder)["megawatt_feed"].count() == 5


def test_import_appends_to_flat_tables_and_uncommitted_batch_is_ignored_and_reimported(
    spark, tmp_path
):
    make_df(spark, "downloads", [feeds.download_row(1, "national")]).write.parquet(
        f"{tmp_path}/downloads.parquet"
    )
    files_df = make_df(
        spark,
        "archive_files",
        [(2, 1, "weather/2024-05-01.json", parse_ts("2024-06-20"), "[]")],
    )
    ArchiveImporter(spark, str(tmp_path)).add(files_df, TODAY)
    next(tmp_path.glob("arrivals/*/_SEALED")).unlink()
    assert collect_sorted(Tables(spark, str(tmp_path))["downloads"], "download_id") == [
        (1,)
    ]
    ArchiveImporter(spark, str(tmp_path)).add(files_df, TODAY)
    assert collect_sorted(
        Tables(spark, str(tmp_path))["downloads"], "download_id", "arrival"
    ) == [(1, None), (2, 2)]


def test_imports_hazard_files_and_reports_invalid_ones(spark, tmp_path):
    daily = {"time": ["2020-01-01", "2020-01-02"], "wind_gusts_10m_max": [20.5, None]}
    site = {"site_id": 9, "daily": daily | {"wind_gusts_10m_max": [20.5, "NaN"]}}
    save(tmp_path / "raw/gusts/2020.json", [site, "n/a", site, site])
    areas = [
        {"notation": "011A", "lat": 52, "long": -1.5},
        7,
        {"notation": 7, "lat": "52"},
        "{oops",
        "{}",
    ]
    save(tmp_path / "raw/flood_areas/page.json", {"items": areas})
    rings = [[[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]]
    geometries = [
        {"type": "MultiPolygon", "coordinates": [rings]},
        {"type": "Polygon", "coordinates": rings},
        None,
    ]
    features = [
        {"properties": {"Name": "_A"}, "geometry": geometry} for geometry in geometries
    ]
    save(tmp_path / "raw/boundaries/map.json", {"features": features})
    save(tmp_path / "later/boundaries/map.json", "<html>")
    save(tmp_path / "later/flood_areas/page.json", {"items": "[]"})
    save(tmp_path / "later/tides/any.json", [])

    regions_df = make_df(spark, "grid_regions", feeds.REGIONS)
    for input_dir, expected_invalid in (
        ("raw", []),
        ("later", [("boundaries",), ("flood_areas",), ("tides",)]),
    ):
        files_df = hazard_files.read_files(spark, f"{tmp_path}/{input_dir}")
        assert (
            collect_sorted(
                import_hazards(files_df, regions_df, f"{tmp_path}/tables"), "kind"
            )
            == expected_invalid
        )
    tables = Tables(spark, f"{tmp_path}/tables")
    assert_table_equals(
        spark, tables["gust_feed"], "gust_feed", [(9, 1, daily), (9, 3, daily)]
    )
    assert_table_equals(
        spark,
        tables["flood_areas"],
        "flood_areas",
        [("011A", 52.0, -1.5), (None, None, None)],
    )
    assert_table_equals(
        spark,
        tables["boundaries"],
        "boundaries",
        [(1, "_A", [rings]), (2, "_A", [rings]), (3, "_A", None)],
    )
    assert collect_sorted(
        summarize_imported_hazards(spark, f"{tmp_path}/tables"),
        "kind",
        "item_no",
        "polygons",
        "points",
        "total",
    ) == [
        ("boundaries", 1, 1, 4, 2.0),
        ("boundaries", 2, 1, 4, 2.0),
        ("boundaries", 3, 0, 0, 0.0),
        ("flood_areas", 1, None, None, None),
        ("flood_areas", 3, None, None, None),
        ("gusts", 1, None, 1, 20.5),
        ("gusts", 3, None, 1, 20.5),
    ]


def test_reads_csv_with_escaped_quotes_and_multiline_fields(spark, tmp_path):
    csv_text = 'issued,office,code,name,type\n2024-03-10 02:30:00,East,011A,"The ""Mill"",\nHolm",Flood Warning\n'
    warnings_df = archive.read_csv(
        spark, "flood_warnings", save(tmp_path / "warnings.csv", csv_text)
    )
    expected_row = (
        parse_ts("2024-03-10 02:30"),
        "East",
        "011A",
        'The "Mill",\nHolm',
        "Flood Warning",
    )
    assert_table_equals(spark, warnings_df, "flood_warnings", [expected_row])
