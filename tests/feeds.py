"""Builders for small synthetic downloads and feed records used in tests."""

import json
from datetime import timedelta

from pyspark.sql import SparkSession

from tests.support import parse_ts, day, make_df
from wattgale.domain import TECHNOLOGIES
from wattgale.operators import ledger
from wattgale.plans.facts import FeedFacts
from wattgale.sources.tables import FEED_TABLES, Tables

NOW = parse_ts("2024-07-01 06:00")

REGIONS = [
    (1, "Upland", "North", False, "A", 1000, "none"),
    (2, "Lowland", "South", False, "B", 3000, "full"),
    (3, "Coast", "South", False, "C", None, None),
    (8, "South", "South", True, None, None, None),
    (9, "Everywhere", "ALL", True, None, None, None),
]


def download_row(
    download_id,
    source,
    start="2024-05-01",
    days=31,
    body=None,
    grid=1,
    fetched=None,
    loaded=None,
) -> dict:
    """Build a `downloads` row. By default, `fetched_at` increases with `download_id`."""
    return {
        "download_id": download_id,
        "grid_id": grid,
        "source": source,
        "window_start": day(start),
        "window_end": day(start) + timedelta(days),
        "compressed_bytes": 2**18,
        "fetched_at": (
            parse_ts(fetched)
            if fetched
            else parse_ts("2024-06-20") + timedelta(minutes=download_id)
        ),
        "loaded_at": parse_ts(loaded) if loaded else None,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def national(*entries: tuple) -> dict:
    """Build a national intensity payload from (time, forecast, actual, label) tuples."""
    fields = ("forecast", "actual", "index")
    return {
        "data": [
            {"from": time, "intensity": dict(zip(fields, values))}
            for time, *values in entries
        ]
    }


def regional_row(
    download_id, period_from, region_id, forecast=100, label="low", mix=()
) -> dict:
    """Build a `regional_feed` row. `mix` contains (fuel, percentage) pairs."""
    return {
        "download_id": download_id,
        "grid_id": 1,
        "period_from": period_from,
        "region_id": region_id,
        "intensity": {"forecast": forecast, "index": label},
        "generationmix": (
            None
            if mix is None
            else [item and {"fuel": item[0], "perc": item[1]} for item in mix]
        ),
    }


def megawatts_row(download_id, period_from, **values: str) -> dict:
    return {
        "download_id": download_id,
        "grid_id": 1,
        "period_from": period_from,
        **values,
    }


def weather_row(
    download_id, point_id, times, wind_speed, radiation=None, temperature=None
) -> dict:
    nulls = [None] * len(times)
    hourly = {
        "time": times,
        "wind_speed_100m": wind_speed,
        "shortwave_radiation": radiation or nulls,
        "temperature_2m": temperature or nulls,
    }
    return {
        "download_id": download_id,
        "grid_id": 1,
        "point_id": point_id,
        "hourly": hourly,
    }


def price_row(
    download_id,
    entry_no,
    tariff_letter,
    rates,
    product="V1",
    valid=("2024-05-01", "2024-06-01"),
) -> dict:
    """Build a `price_feed` row. `rates` contains (time, price) pairs."""
    return {
        "download_id": download_id,
        "grid_id": 1,
        "entry_no": entry_no,
        "product": product,
        "valid_from": day(valid[0]),
        "valid_to": day(valid[1]),
        "tariff_letter": tariff_letter,
        "rates": [rate and {"from": rate[0], "p": rate[1]} for rate in rates],
    }


def scenario_record(
    technology, scenario, capacity_by_year: dict, **extra_fields
) -> dict:
    """Build a scenario record for one edition of the capacity dataset."""
    return {
        "Variable": "Capacity (MW)",
        "Type": technology,
        "Scenario": scenario,
        **capacity_by_year,
        **extra_fields,
    }


def healthy_grid(grid: int) -> dict[str, list]:
    """Build one minimal download per source that passes the blocking checks. Download ids start at 100 * grid."""
    base_id, time = 100 * grid, "2024-05-02T10:00"
    fes_types = ("offshore wind", "onshore wind", "solar", "battery")
    capacity = {
        "fes": {
            "2024": [
                scenario_record(tech, "Ten Year Forecast", {"2023": 1000, "2030": 2000})
                for tech in fes_types
            ]
        },
        "adequacy": [
            {
                "Technology": name,
                "Future Year": "2030/31",
                "Installed Capacity (MW)": 3000,
            }
            for name in TECHNOLOGIES
        ],
    }
    mix = {"data": [{"from": time, "generationmix": [{"fuel": "wind", "perc": 100}]}]}
    return {
        "downloads": [
            download_row(
                base_id, "national", body=national((time, 90, 95, "low")), grid=grid
            ),
            download_row(base_id + 1, "generation", body=mix, grid=grid),
            download_row(base_id + 2, "regional", grid=grid),
            download_row(base_id + 3, "weather", grid=grid),
            download_row(base_id + 4, "prices", grid=grid),
            download_row(base_id + 5, "megawatts", grid=grid),
            download_row(base_id + 6, "capacity", "2019-01-01", 2000, capacity, grid),
        ],
        "regional_feed": [
            regional_row(base_id + 2, time, 1, mix=[("wind", 60.0), ("gas", 40.0)])
        ],
        "weather_feed": [weather_row(base_id + 3, 1, [time], [12.0])],
        "price_feed": [price_row(base_id + 4, 1, "A", [(time, 20.0)])],
        "megawatt_feed": [
            megawatts_row(base_id + 5, f"{time}:00", wind="300", gas="100")
        ],
    }


def tables(spark: SparkSession, *parts: dict[str, list], **rows: list) -> Tables:
    """Build input tables by combining `parts` and `rows`, both keyed by table name. Omitted tables are empty."""
    dfs = {
        name: make_df(
            spark, name, [row for part in (*parts, rows) for row in part.get(name, [])]
        )
        for name in ("downloads", *FEED_TABLES.values())
    }
    return Tables(
        spark, frames={**dfs, "grid_regions": make_df(spark, "grid_regions", REGIONS)}
    )


def facts(spark: SparkSession, *parts: dict[str, list], **rows: list) -> FeedFacts:
    inputs = tables(spark, *parts, **rows)
    return FeedFacts(inputs, ledger.get_latest_downloads(inputs["downloads"]))
