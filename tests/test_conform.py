"""Tests for conforming synthetic dirty records into fact tables."""

from decimal import Decimal

from tests import feeds
from tests.feeds import (
    download_row,
    megawatts_row,
    national,
    regional_row,
    scenario_record,
)
from tests.support import parse_ts, make_df, collect_sorted
from wattgale.operators import capacity, conform, rejections
from wattgale.sources import documents

TEN = "2024-05-02T10:00Z"
HALF_PAST = "2024-05-02T10:30Z"
NAN = float("nan")


def test_json_validation_accepts_only_a_single_complete_object(spark):
    valid = ["{}", ' {\n "data" : [ ] }\n', '{"data": "odd", "a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '{"data": [',
        "{'a': 1}",
        '{"a": NaN}',
        "<html>",
    ]
    invalid += ["{}" + suffix for suffix in (" x", "{}", ",{}", "]}")]
    invalid += [
        '{"data":[]}],"x":[1',
        '{}],"closed":true} junk',
        '{}],"value":[{},{}',
        '"{}"',
        '{"a": "line\nbreak"}',
    ]
    bodies_df = make_df(spark, "body STRING", [(body,) for body in valid + invalid])
    result_df = bodies_df.selectExpr("body", documents.is_valid_json_sql())
    assert dict(result_df.collect()) == dict.fromkeys(valid, True) | dict.fromkeys(
        invalid, False
    )


def test_landing_preserves_raw_body_and_quarantines_malformed_documents(
    spark, tmp_path
):
    downloads = [
        download_row(1, "national", body='{\r\n "data": [null, 7, {"from": "é"}]}'),
        download_row(2, "generation", body='{"data": null}'),
        download_row(
            3,
            "capacity",
            body={
                "fes": {"2023": [{}, {}], "2024": None, "2025": [None]},
                "adequacy": [{}],
            },
        ),
        download_row(4, "capacity", body='{"fes": {'),
        download_row(5, "national"),
        download_row(6, "regional"),
    ]
    documents.write_to_landing(
        make_df(spark, "downloads", downloads), f"{tmp_path}/landing"
    )
    landed_df = documents.read_landed(spark, f"{tmp_path}/landing")
    documents.quarantine(landed_df, f"{tmp_path}/quarantine")
    assert collect_sorted(landed_df, "download_id", "entries") == [
        (1, 3),
        (2, 0),
        (3, 4),
        (4, None),
        (5, None),
    ]
    assert collect_sorted(landed_df, "download_id", "body") == [
        (row["download_id"], row["body"]) for row in downloads[:5]
    ]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/quarantine"), "download_id"
    ) == [(4,), (5,)]


def test_national_intensity_nulls_invalid_values_and_keeps_first_duplicate(spark):
    body = national(
        ("2024-04-30T23:30Z", 1, 1),
        ("2024-05-01T00:00Z", -1, 0, "low"),
        ("2024-05-01T23:30Z", 1000, 13579),
        (TEN, None, None),
        (TEN, 50, 50, "low"),
        (HALF_PAST, "many", 10**12, "high"),
        ("2024-06-01T00:00Z", 1, 1),
        ("soon", 1, 1),
    )
    body["data"] += [None, 7]
    df = feeds.facts(spark, downloads=[download_row(1, "national", body=body)])[
        "national_intensity"
    ]
    assert collect_sorted(
        df, "date_key", "half_hour", "forecast", "actual", "intensity_index"
    ) == [
        (20240501, 2, None, 0, "low"),
        (20240502, 1, 1000, None, None),
        (20240502, 22, None, None, None),
        (20240502, 23, None, None, "high"),
    ]


def test_window_fails_on_malformed_body_or_empty_national_data(spark):
    downloads = [
        download_row(1, "national", body=national((TEN, 1, 1))),
        download_row(2, "national", body=national(("2023-01-01T00:00Z", 1, 1)), grid=2),
        download_row(3, "national", body="{}", grid=3),
        download_row(
            4, "national", body='{"data": [{"from": "2024-05-02T10:00Z"}]} cut', grid=4
        ),
        download_row(5, "generation", body="{}"),
        download_row(6, "capacity", body=None),
    ]
    facts = feeds.facts(spark, downloads=downloads)
    expected_reasons = [
        (2, "no rows"),
        (3, "no rows"),
        (4, "unreadable"),
        (6, "unreadable"),
    ]
    assert collect_sorted(facts["pending"], "download_id", "reason") == expected_reasons
    assert collect_sorted(facts["national_intensity"], "grid_id") == [(1,)]


def test_national_mix_keeps_max_share_within_decimal_range(spark):
    items = [
        ("wind", 1.15),
        ("wind", 0.9),
        ("wind", 999.95),
        ("Gas", 5),
        ("coal", None),
        ("storage", -0.25),
        (None, 1),
    ]
    mix = [{"fuel": fuel, "perc": share} for fuel, share in items]
    body = {"data": [{"from": TEN, "generationmix": [*mix, None]}, {"from": HALF_PAST}]}
    df = feeds.facts(spark, downloads=[download_row(1, "generation", body=body)])[
        "national_mix"
    ]
    assert collect_sorted(df, "fuel_id", "share_pct") == [
        (1, Decimal("1.2")),
        (10, Decimal("-0.3")),
    ]


def test_national_mix_drops_only_malformed_items(spark):
    mix = [
        {"fuel": "wind", "perc": 60},
        "n/a",
        7,
        {"fuel": "coal", "perc": "1,2"},
        {"fuel": "gas", "perc": 39.95},
    ]
    body = {
        "data": [
            {"from": TEN, "generationmix": mix},
            [],
            {"from": HALF_PAST, "generationmix": "none"},
        ]
    }
    df = feeds.facts(spark, downloads=[download_row(1, "generation", body=body)])[
        "national_mix"
    ]
    assert collect_sorted(df, "fuel_id", "share_pct") == [
        (1, Decimal("60.0")),
        (8, Decimal("40.0")),
    ]


def test_regional_facts_deduplicate_and_drop_invalid_intensities(spark):
    records = [
        regional_row(1, TEN, 1, 999, "very low", [("wind", 99.0)]),
        regional_row(
            2,
            TEN,
            1,
            50,
            "low",
            [("wind", 1.15), ("wind", 1.0), ("gas", 1e6), (" coal", 3.0), None],
        ),
        regional_row(
            2, TEN, 1, 200, "high", [("gas", 7.0), ("solar", NAN), ("hydro", None)]
        ),
        regional_row(2, TEN, 2, -5, "low", [("wind", 5.0)]),
        regional_row(2, TEN, 3, None, "low", [("wind", 5.0)]),
        regional_row(2, TEN, None),
        regional_row(2, TEN, 77, 0, None, None) | {"grid_id": 5},
        regional_row(2, "2024-06-01T00:00Z", 1),
    ]
    facts = feeds.facts(
        spark,
        downloads=[download_row(1, "regional"), download_row(2, "regional")],
        regional_feed=records * 3,
    )
    intensity = collect_sorted(
        facts["regional_intensity"],
        "grid_id",
        "region_id",
        "intensity",
        "intensity_index",
    )
    assert intensity == [(1, 1, 200, "low"), (1, 77, 0, None)]
    assert collect_sorted(
        facts["regional_mix"], "region_id", "fuel_id", "double(share_pct)"
    ) == [(1, 1, 1.2), (1, 8, 7.0)]
    pivoted_df = conform.pivot_mix_shares(facts["regional_mix"])
    assert collect_sorted(pivoted_df) == collect_sorted(
        facts.regional_shares, *pivoted_df.columns
    )


def test_weather_keeps_duplicates_and_rejects_mismatched_array_lengths(spark):
    times = [TEN, TEN, "2024-05-02T11:00", "2024-05-02T12:00", "2024-06-01T00:00"]
    measure_arrays = (
        [1.15, None, NAN, 1e9, 1.0],
        [2.5, None, None, 3e9, 1.0],
        [-0.05, 4.0, None, NAN, 1.0],
    )
    records = [
        feeds.weather_row(1, 1, times, *measure_arrays),
        feeds.weather_row(1, 2, [TEN, HALF_PAST], [1.0]),
        feeds.weather_row(1, 3, [TEN], None),
    ]
    facts = feeds.facts(
        spark, downloads=[download_row(1, "weather")], weather_feed=records
    )
    select_exprs = (
        "hour(hour_start_utc)",
        "double(wind_speed_100m)",
        "solar_radiation",
        "double(temperature_c)",
    )
    assert collect_sorted(facts["weather"], *select_exprs) == [
        (10, None, None, 4.0),
        (10, 1.2, 3, -0.1),
        (12, None, None, None),
    ]
    assert collect_sorted(facts.rejected("weather"), "point_id") == [(2,), (3,)]


def test_generation_parses_strings_leniently_and_adds_embedded_wind(spark):
    records = [
        megawatts_row(
            1,
            "2024-05-02T10:00:00",
            wind="100",
            gas=" -7.25 ",
            coal="1,204",
            solar="n/a",
            hydro="99999999",
        ),
        megawatts_row(1, "2024-05-02 11:00:00", wind="", wind_emb="5", storage="NaN"),
        megawatts_row(1, "2024-05-02T12:00:00", wind="0.05", wind_emb="0.05"),
        megawatts_row(1, "2024-05-02T12:00:00", wind="0.05", wind_emb="0.05"),
        megawatts_row(1, "2024-05-02T13:00:00", wind="9999999", wind_emb="1"),
    ]
    df = feeds.facts(
        spark, downloads=[download_row(1, "megawatts")], megawatt_feed=records
    )["generation"]
    expected = [(10, 1, 100.0), (10, 8, -7.3), (12, 1, 0.2), (12, 1, 0.2)]
    assert (
        collect_sorted(df, "hour(period_start_utc)", "fuel_id", "double(mw)")
        == expected
    )


def test_prices_keep_first_valid_rate_of_active_tariff_version(spark):
    records = [
        feeds.price_row(1, 3, "A", [(TEN, 1.0), (HALF_PAST, -999.0)], "LATE"),
        feeds.price_row(
            1,
            2,
            "A",
            [None, (TEN, None), (TEN, 1e5), (TEN, 12.3455), (TEN, 2.0)],
            "FIRST",
        ),
        feeds.price_row(
            1, -1, "A", [(TEN, 3.0)], "OFF-SALE", valid=("2024-05-01", "2024-05-02")
        ),
        feeds.price_row(1, 4, "a", [(TEN, 4.0)]),
    ]
    facts = feeds.facts(
        spark, downloads=[download_row(1, "prices")], price_feed=records
    )
    assert collect_sorted(
        facts["prices"], "period_start_utc", "region_id", "price_p_kwh", "product_code"
    ) == [
        (parse_ts("2024-05-02 10:00"), 1, Decimal("12.346"), "FIRST"),
        (parse_ts("2024-05-02 10:30"), 1, Decimal("-999.000"), "LATE"),
    ]
    assert collect_sorted(facts.rejected("prices"), "entry_no") == [(4,)]


def test_melt_capacity_normalizes_name_variants(spark):
    values_by_year = {
        "2023": "1,200",
        "2024": "n/a",
        "2025": "Infinity",
        "2026 note": 5,
    }
    records = [
        scenario_record(" Solar PV ", "", values_by_year, Pathway="Green"),
        scenario_record(
            "battery", "Slow", {"2023": 7.5, "3023": 1, "2024": None, "2025": "1d"}
        ),
        scenario_record("wave", "Slow", {"2023": 1}),
        scenario_record("solar", None, {"2023": 1}),
        scenario_record("solar", "Slow", {"2023": 1}, Variable="Output (TWh)"),
        None,
    ]
    facts = feeds.facts(
        spark, downloads=[download_row(1, "capacity", body={"fes": {"2024": records}})]
    )
    melted_df = capacity.melt_capacity(facts.documents("capacity")).drop(
        "grid_id", "window_start"
    )
    assert collect_sorted(melted_df) == [
        (2024, "Green", "Solar", 2023, 1200.0),
        (2024, "Slow", "Batteries", 2023, 7.5),
    ]


def test_capacity_actuals_outlook_and_targets(spark):
    def make_adequacy_record(technology, year="2030/31", **extra_fields):
        return {
            "Technology": technology,
            "Future Year": year,
            "Installed Capacity (MW)": "40.25",
            **extra_fields,
        }

    editions = {
        "2023": [scenario_record("solar", "Ten Year Old", {"2022": 0, "2030": 999})],
        "2024": [
            scenario_record("solar", "Slow", {"2023": 10.1, "2030": 1}),
            scenario_record("solar pv", "Slow", {"2023": 0.4}),
            scenario_record("solar", "Ten Year B", {"2023": 10.2, "2030": 20}),
            scenario_record("solar", "Ten Year C", {"2030": 5}),
            scenario_record("solar", "Ten Year A", {"2029": 5}),
        ],
    }
    adequacy = [
        make_adequacy_record("Solar"),
        make_adequacy_record("Solar", Installed_Capacity_in_MW=0.25),
        make_adequacy_record("Solar", "2035/36"),
        make_adequacy_record("Batteries", Installed_Capacity_in_MW=None),
        make_adequacy_record("solar"),
    ]
    facts = feeds.facts(
        spark,
        downloads=[
            download_row(1, "capacity", body={"fes": editions, "adequacy": adequacy})
        ],
    )
    assert collect_sorted(facts["capacity"].drop("grid_id", "window_start")) == [
        ("Solar", 2023, "actual", "Edition 2024", 11),
        ("Solar", 2030, "outlook", "Edition 2024 Ten Year B", 25),
        ("Solar", 2030, "target", "Target portfolio", 41),
    ]


def test_capacity_drops_only_malformed_records(spark):
    editions = {
        "2022": "n/a",
        "2023": [7],
        "2024": ["n/a", scenario_record("Solar\t", "Slow", {"2023": 5}), [1]],
    }
    adequacy = [
        7,
        {"Technology": "Solar", "Future Year": "2030/31", "Installed Capacity (MW)": 9},
        "n/a",
    ]
    facts = feeds.facts(
        spark,
        downloads=[
            download_row(1, "capacity", body={"fes": editions, "adequacy": adequacy})
        ],
    )
    assert collect_sorted(facts["capacity"], "basis", "year", "capacity_mw") == [
        ("actual", 2023, 5),
        ("target", 2030, 9),
    ]


def test_large_capacities_are_summed_and_overflow_fails_only_its_window(spark):
    def make_capacity_body(*capacities_mw):
        return {
            "fes": {
                "2024": [
                    scenario_record("solar", "Slow", {"2023": mw, "2040": 1e300})
                    for mw in capacities_mw
                ]
            }
        }

    bodies = [
        make_capacity_body(1e15, 0.5),
        make_capacity_body(5e18, 5e18),
        make_capacity_body("1e40"),
    ]
    downloads = [
        download_row(grid_id, "capacity", body=body, grid=grid_id)
        for grid_id, body in enumerate(bodies)
    ]
    facts = feeds.facts(spark, downloads=downloads)
    assert collect_sorted(facts["capacity"], "grid_id", "capacity_mw") == [
        (0, 10**15 + 1)
    ]
    assert collect_sorted(facts["pending"], "grid_id", "reason") == [
        (1, "overflow"),
        (2, "overflow"),
    ]


def test_price_rejections_are_counted_by_first_matching_reason(spark):
    rates = [
        None,
        ("soon", None),
        ("2024-06-02T00:00Z", None),
        (TEN, None),
        (TEN, 1e5),
        (TEN, 1.0),
        (TEN, 2.0),
    ]
    records = [
        feeds.price_row(1, 1, "A", rates),
        feeds.price_row(1, 2, "B", [(TEN, 1.0)]),
        feeds.price_row(1, 3, "?", rates),
    ]
    facts = feeds.facts(
        spark, downloads=[download_row(1, "prices")], price_feed=records
    )
    assert collect_sorted(
        rejections.count_price_rejections(facts.records("prices"), facts.regions),
        "reason",
        "whole_row",
        "records",
    ) == [
        ("bad_time", False, 2),
        ("no_value", False, 2),
        ("outside_dates", False, 1),
        ("repeat", False, 1),
        ("unknown_letter", True, 1),
    ]
    assert facts["prices"].count() == 2


def test_weather_and_gust_rejections_are_counted_by_first_matching_reason(spark):
    times = [TEN, "n/a", None, "2024-06-01T00:00", HALF_PAST, HALF_PAST]
    wind_speeds = [1.0, None, 1.0, None, NAN, None]
    records = [
        feeds.weather_row(1, 1, times, wind_speeds),
        feeds.weather_row(1, 2, [TEN], []),
        feeds.weather_row(1, 3, [TEN], None),
    ]
    facts = feeds.facts(
        spark, downloads=[download_row(1, "weather")], weather_feed=records
    )
    assert collect_sorted(
        rejections.count_weather_rejections(facts.records("weather")),
        "reason",
        "whole_row",
        "records",
    ) == [
        ("bad_time", False, 2),
        ("no_value", False, 2),
        ("null_list", True, 1),
        ("outside_dates", False, 1),
        ("unequal_lists", True, 1),
    ]
    daily_gusts = {
        "time": ["2020-01-01", "2020-02-30", None, "2020-01-03"],
        "wind_gusts_10m_max": [9.0, 9.0, None, NAN],
    }
    gusts_df = make_df(
        spark,
        "gust_feed",
        [
            (7, 1, daily_gusts),
            (7, 1, daily_gusts),
            (8, 1, None),
            (8, 1, daily_gusts | {"time": []}),
        ],
    )
    assert collect_sorted(rejections.gusts(gusts_df)) == [
        ("gusts", 7, "bad_time", False, 4),
        ("gusts", 7, "no_value", False, 2),
        ("gusts", 8, "null_list", True, 1),
        ("gusts", 8, "unequal_lists", True, 1),
    ]


def test_national_intensity_ignores_double_encoded_entries_and_mistyped_fields(spark):
    encoded_entry = f'{{"from": "{HALF_PAST}", "intensity": {{"forecast": 5}}}}'
    body = {
        "data": [encoded_entry, "{oops", *feeds.national((TEN, "90", 95, 7))["data"]]
    }
    df = feeds.facts(spark, downloads=[download_row(1, "national", body=body)])[
        "national_intensity"
    ]
    assert collect_sorted(df, "forecast", "actual", "intensity_index") == [
        (None, 95, None)
    ]
