from collections import Counter
from itertools import pairwise

from tests.feeds import download_row, regional_row
from tests.support import parse_ts, day, make_df, collect_sorted
from wattgale.operators import freshness, ledger, revisions, tariffs


def test_latest_download_is_selected_by_fetch_time_then_highest_id(spark):
    downloads = [
        download_row(9, "national", fetched="2024-06-01"),
        download_row(2, "national", fetched="2024-06-02"),
        download_row(3, "national", fetched="2024-06-02"),
        download_row(4, "National"),
    ]
    latest_df = ledger.get_latest_downloads(make_df(spark, "downloads", downloads))
    assert collect_sorted(latest_df, "download_id", "superseded") == [(3, 2), (4, 0)]


def test_upsert_ignores_older_and_duplicate_downloads(spark):
    existing = [
        download_row(10 * grid_id, "prices", grid=grid_id, loaded="2024-06-21")
        for grid_id in (1, 2, 3)
    ]
    incoming = [
        download_row(download_id, "prices", grid=grid_id)
        for download_id, grid_id in ((5, 1), (20, 2), (31, 3), (32, 3), (7, 4))
    ]
    existing_df = make_df(spark, "downloads", existing)
    incoming_df = make_df(spark, "downloads", incoming)
    upserted_df = ledger.upsert(existing_df, incoming_df)
    assert collect_sorted(
        ledger.diff_ledgers(existing_df, upserted_df),
        "download_id",
        "loaded_at IS NULL",
        "action",
    ) == [
        (7, True, "inserted"),
        (10, False, "kept"),
        (20, False, "kept"),
        (32, True, "replaced"),
    ]
    assert collect_sorted(ledger.upsert(upserted_df, incoming_df)) == collect_sorted(
        upserted_df
    )


def test_expected_windows_are_contiguous_from_source_start_to_today(spark):
    today = day("2026-11-09")
    windows = collect_sorted(
        freshness.build_expected_windows(
            make_df(spark, "grid_id BIGINT", [(1,), (1,)]), today
        ).drop("grid_id")
    )
    expected_counts = {
        "national": 222,
        "generation": 222,
        "regional": 444,
        "weather": 103,
        "prices": 103,
        "megawatts": 215,
    }
    assert Counter(source for source, _, _ in windows) == expected_counts | {
        "capacity": 1
    }
    for source in expected_counts:
        date_ranges = [(start, end) for name, start, end in windows if name == source]
        assert all(earlier[1] == later[0] for earlier, later in pairwise(date_ranges))
        assert date_ranges[-1][0] <= today < date_ranges[-1][1]


def test_no_window_is_expected_before_source_start_date(spark):
    windows_df = freshness.build_expected_windows(
        make_df(spark, "grid_id BIGINT", [(1,)]), day("2009-02-01")
    )
    assert collect_sorted(windows_df, "source", "month(window_start)") == [
        ("megawatts", 1),
        ("megawatts", 2),
    ]


def test_seven_day_freshness_threshold_is_inclusive(spark):
    downloads = [
        download_row(1, "weather", fetched="2024-06-08 00:00:00"),
        download_row(2, "prices", fetched="2024-06-07 23:59:59"),
        download_row(3, "capacity", fetched="2024-06-24 06:00:00"),
        download_row(4, "capacity", fetched="2024-06-24 05:59:59", grid=2),
    ]
    expected_windows_df = make_df(
        spark, "downloads", [*downloads, download_row(5, "regional")]
    ).select(*ledger.WINDOW_KEY, "window_end")
    args = (
        expected_windows_df,
        make_df(spark, "downloads", downloads),
        parse_ts("2024-07-01 06:00"),
    )
    assert collect_sorted(
        freshness.find_stale_windows(*args),
        "grid_id",
        "fetch_order",
        "source",
        "reason",
    ) == [
        (1, 1, "regional", "missing"),
        (1, 2, "prices", "unsettled"),
        (2, 1, "capacity", "expired"),
    ]
    first_fetch_df = freshness.find_stale_windows(*args).filter("fetch_order = 1")
    assert collect_sorted(first_fetch_df, "source") == [("capacity",), ("regional",)]


def test_merge_versions_adds_new_versions_and_preserves_known_dates(spark):
    products = [
        (1, "AGILE-1", "2020-05-01", True),
        (1, "AGILE-1", "2019-01-01", False),
        (1, "LEGACY", "2018-01-01", True),
        (1, "AGILE-2", "soon", True),
        (1, "AGILE-2", "2022-03-01T23:30:00-05:00", False),
        (1, "AGILE-2", "2022-04-01", False),
        (1, "AGILE-OUTGOING", "2021-01-01", False),
        (1, "agile-3", "2021-01-01", False),
        (2, "AGILE-1", None, False),
    ]
    assert collect_sorted(
        tariffs.merge_versions(make_df(spark, "tariff_products", products * 2))
    ) == [
        (1, "AGILE-1", day("2020-05-01"), False),
        (1, "AGILE-2", day("2022-03-01"), True),
        (1, "LEGACY", day("2018-01-01"), False),
    ]


def test_windows_are_split_at_version_launch_dates(spark):
    windows_df = make_df(
        spark,
        "downloads",
        [
            download_row(1, "prices", "2024-03-01"),
            download_row(2, "prices", "2024-09-01", 153),
        ],
    )
    launches = [
        ("OLD", "2024-03-20"),
        ("NEW-A", "2024-10-01"),
        ("NEW-B", "2024-10-01"),
        ("FUTURE", "9999-01-01"),
    ]
    versions_df = make_df(
        spark,
        "grid_id BIGINT, code STRING, on_sale DATE",
        [(1, code, day(launch_date)) for code, launch_date in launches],
    )
    assert collect_sorted(
        tariffs.split_by_validity(windows_df, versions_df),
        "string(valid_from)",
        "string(valid_to)",
        "code",
    ) == [
        ("2024-03-20", "2024-04-01", "OLD"),
        ("2024-09-01", "2024-10-01", "OLD"),
        ("2024-10-01", "2025-02-01", "NEW-B"),
    ]


def test_revision_is_compared_with_previous_download(spark):
    timestamp = "2024-05-02T10:00Z"
    downloads = [
        download_row(download_id, "regional", grid=grid_id)
        for download_id, grid_id in ((1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (6, 3))
    ]
    previous_rows = [
        regional_row(2, timestamp, 1, 10, None),
        regional_row(2, timestamp, 2),
        regional_row(2, timestamp, 3),
        regional_row(2, timestamp, 4),
    ]
    latest_rows = [
        regional_row(3, timestamp, 1, 10, None),
        regional_row(3, timestamp, 2, 99),
        regional_row(3, timestamp, 3, label="Low"),
    ]
    feed_df = make_df(
        spark,
        "regional_feed",
        [
            regional_row(1, timestamp, 5),
            *previous_rows,
            *latest_rows,
            regional_row(3, timestamp, 5),
        ],
    )
    pairs_df = revisions.get_last_two_downloads(make_df(spark, "downloads", downloads))
    changes_df = revisions.count_revision_changes(pairs_df, feed_df).drop(
        "window_start"
    )
    assert collect_sorted(changes_df) == [(1, 3, 2, 1, 1, 2, 1), (2, 5, 4, 0, 0, 0, 0)]
