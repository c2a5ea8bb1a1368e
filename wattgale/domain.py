"""Domain constants and definitions for the warehouse: fuels, technologies, sources and fact tables."""

from dataclasses import dataclass
from datetime import date

LOCAL_TIMEZONE = "Europe/London"
CALENDAR_FIRST_DAY = date(2009, 1, 1)
CALENDAR_LAST_DAY = date(2030, 12, 31)

# Fuels in ID order; IDs start at 1.
FUELS = (
    "wind",
    "solar",
    "hydro",
    "biomass",
    "nuclear",
    "imports",
    "other",
    "gas",
    "coal",
    "storage",
)
FUEL_IDS = {fuel: fuel_id for fuel_id, fuel in enumerate(FUELS, start=1)}
CLEAN_FUELS = ("wind", "solar", "hydro", "biomass", "nuclear")

# Technologies with a capacity target, in tie-break order.
TECHNOLOGIES = ("Offshore wind", "Onshore wind", "Solar", "Batteries")
CAPACITY_BASES = ("actual", "outlook", "target")

# Valid range for carbon intensity, in gCO2/kWh.
INTENSITY_RANGE = (0, 1000)


@dataclass(frozen=True)
class Target:
    """A grid's target share of clean power and the deadline for reaching it."""

    clean_pct: float = 95.0
    day: date = date(2030, 7, 1)

    @property
    def year(self) -> int:
        return self.day.year


TARGET = Target()


@dataclass(frozen=True)
class Source:
    """A data source that is fetched in consecutive date windows.

    `step` is the window length as a SQL interval. If it is None, the source is a snapshot: a single window from
    `origin` to the fetch date.
    """

    name: str
    origin: date
    step: str | None


# Listed in fetch order.
SOURCES = {
    source.name: source
    for source in (
        Source("national", date(2018, 5, 11), "14 DAYS"),
        Source("generation", date(2018, 5, 11), "14 DAYS"),
        Source("regional", date(2018, 5, 11), "7 DAYS"),
        Source("weather", date(2018, 5, 1), "1 MONTH"),
        Source("prices", date(2018, 5, 1), "1 MONTH"),
        Source("megawatts", date(2009, 1, 1), "1 MONTH"),
        Source("capacity", date(2019, 1, 1), None),
    )
}


@dataclass(frozen=True)
class Fact:
    """A fact table definition: its source, schema and nullable columns."""

    name: str
    source: str
    schema: str
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(", ")]

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]


FACTS = {
    fact.name: fact
    for fact in (
        Fact(
            "national_intensity",
            "national",
            "grid_id BIGINT, period_start_utc TIMESTAMP_NTZ, period_start_local TIMESTAMP_NTZ, date_key INT, "
            "half_hour INT, forecast INT, actual INT, intensity_index STRING",
            optional=("forecast", "actual", "intensity_index"),
        ),
        Fact(
            "national_mix",
            "generation",
            "grid_id BIGINT, period_start_utc TIMESTAMP_NTZ, fuel_id INT, date_key INT, half_hour INT, "
            "share_pct DECIMAL(4,1)",
        ),
        Fact(
            "regional_intensity",
            "regional",
            "grid_id BIGINT, period_start_utc TIMESTAMP_NTZ, region_id BIGINT, date_key INT, half_hour INT, "
            "intensity INT, intensity_index STRING",
            optional=("intensity_index",),
        ),
        Fact(
            "regional_mix",
            "regional",
            "grid_id BIGINT, period_start_utc TIMESTAMP_NTZ, region_id BIGINT, fuel_id INT, date_key INT, "
            "half_hour INT, share_pct DECIMAL(4,1)",
        ),
        Fact(
            "weather",
            "weather",
            "grid_id BIGINT, hour_start_utc TIMESTAMP_NTZ, point_id BIGINT, wind_speed_100m DECIMAL(4,1), "
            "solar_radiation INT, temperature_c DECIMAL(4,1)",
            optional=("wind_speed_100m", "solar_radiation", "temperature_c"),
        ),
        Fact(
            "prices",
            "prices",
            "grid_id BIGINT, period_start_utc TIMESTAMP_NTZ, region_id BIGINT, date_key INT, half_hour INT, "
            "price_p_kwh DECIMAL(7,3), product_code STRING",
            optional=("product_code",),
        ),
        Fact(
            "generation",
            "megawatts",
            "grid_id BIGINT, period_start_utc TIMESTAMP_NTZ, fuel_id INT, date_key INT, half_hour INT, "
            "mw DECIMAL(8,1)",
        ),
        Fact(
            "capacity",
            "capacity",
            "grid_id BIGINT, technology STRING, year INT, basis STRING, source_name STRING, capacity_mw BIGINT",
        ),
    )
}


def get_fact_names(source: str) -> list[str]:
    """Return the names of the fact tables loaded from a source."""
    return [fact.name for fact in FACTS.values() if fact.source == source]


PERILS = ("storm", "flood")


@dataclass(frozen=True)
class ModelSettings:
    """Parameters of the storm and flood loss model."""

    storm_years: range = range(1979, 2026)
    flood_years: range = range(2006, 2026)
    # Gusts above this per-region quantile cause damage, which scales with the relative excess raised to this power.
    gust_quantile: float = 0.98
    damage_power: float = 3.0
    # Total insured weather losses for one year, in pounds. Losses not explained by storms are attributed to floods.
    calibration_year: int = 2023
    calibration_total: float = 863e6
    # Fit a Pareto tail to this top fraction of daily losses, given enough data. A shape below 1 keeps its mean finite.
    tail_share: float = 0.10
    tail_min_losses: int = 20
    tail_max_shape: float = 0.9
    sampled_years: int = 100_000
    seed: int = 2030

    @property
    def years(self) -> dict[str, range]:
        """The years of historical data for each peril."""
        return {"storm": self.storm_years, "flood": self.flood_years}


MODEL_SETTINGS = ModelSettings()
