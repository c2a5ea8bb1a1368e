"""Dimension tables of the star schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattgale.domain import CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY, CLEAN_FUELS, FUELS
from wattgale.functions.columns import named_aggregates, literal, is_in, union_all
from wattgale.functions.timekeys import date_key, season


@dataclass(frozen=True)
class DimensionAttributes:
    """Schema of a caller-supplied dimension. The first column is the primary key; `required` columns are not null."""

    schema: str
    required: tuple[str, ...]
    rules: tuple[str, ...] = ()

    def validated(self, members: DataFrame) -> DataFrame:
        """Cast members to the schema, filling missing columns with null. Raise ValueError listing any failed checks."""
        column_types = dict(field.split() for field in self.schema.split(", "))
        source_exprs = {
            name: name if name in members.columns else "NULL" for name in column_types
        }
        typed_df = members.selectExpr(
            *(
                f"CAST({source_exprs[name]} AS {dtype}) AS {name}"
                for name, dtype in column_types.items()
            )
        )
        key = typed_df.columns[0]
        checks = {
            f"{key} is unique": f"count({key}) = count(DISTINCT {key})",
            **{
                f"{name} is given": f"count({name}) = count(*)"
                for name in self.required
            },
            **{rule: f"count_if(NOT ({rule})) = 0" for rule in self.rules},
        }
        if failed_checks := [
            name
            for name, passed in zip(
                checks, typed_df.selectExpr(*checks.values()).first()
            )
            if not passed
        ]:
            raise ValueError(
                f"the members break these rules: {'; '.join(failed_checks)}"
            )
        return typed_df


FUEL_TYPES = DimensionAttributes(
    "fuel_id INT, fuel STRING, is_clean BOOLEAN, name STRING, category STRING, is_renewable BOOLEAN",
    required=("fuel_id", "fuel", "is_clean", "name", "category", "is_renewable"),
)
WEATHER_POINTS = DimensionAttributes(
    "point_id BIGINT, name STRING, region_id BIGINT, is_offshore BOOLEAN, latitude DOUBLE, longitude DOUBLE",
    required=("point_id", "name", "is_offshore"),
    rules=("latitude BETWEEN -90 AND 90", "longitude BETWEEN -180 AND 180"),
)


def build_calendar(
    spark: SparkSession,
    start_date: date = CALENDAR_FIRST_DAY,
    end_date: date = CALENDAR_LAST_DAY,
) -> DataFrame:
    """Build the date dimension from `start_date` to `end_date` inclusive. Weekdays run from 1 (Monday) to 7."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1).selectExpr(
        f"DATE '{start_date}' + int(id) AS day"
    )
    return days.selectExpr(
        f"{date_key('day')} AS date_key",
        "day",
        "year(day) AS year",
        "month(day) AS month",
        "monthname(day) AS month_name",
        "weekday(day) + 1 AS day_of_week",
        "dayname(day) AS day_name",
        "weekday(day) >= 5 AS is_weekend",
        f"{season('month')} AS season",
    )


def compute_calendar_coverage(calendar: DataFrame, generation: DataFrame) -> DataFrame:
    """Add the number of `grids` with generation data, and their distinct `half_hours`, to each local calendar day."""
    grid_days = generation.groupBy("date_key", "grid_id").agg(
        *named_aggregates(periods="count(DISTINCT period_start_utc)")
    )
    daily_coverage = grid_days.groupBy("date_key").agg(
        *named_aggregates(grids="count(*)", half_hours="sum(periods)")
    )
    return calendar.join(daily_coverage, "date_key", "left").fillna(
        0, ["grids", "half_hours"]
    )


def build_fuel_dimension(
    spark: SparkSession, clean_fuels: Sequence[str] = CLEAN_FUELS
) -> DataFrame:
    """Return one row per fuel, with its ID and is_clean flag."""
    fuels = spark.sql(f"SELECT posexplode({literal(FUELS)}) AS (position, fuel)")
    return fuels.selectExpr(
        "position + 1 AS fuel_id", "fuel", f"{is_in('fuel', clean_fuels)} AS is_clean"
    )


def build_weather_point_dimension(weather_feed: DataFrame) -> DataFrame:
    """Return the distinct point IDs in the weather feed."""
    return weather_feed.select("point_id").distinct()


def summarize_member_usage(
    fuel_types: DataFrame, points: DataFrame, generation: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return each fuel and weather point with its attributes, `fact_rows` count and mean MW or wind speed."""

    def summarize_dimension(
        dimension_name: str, members: DataFrame, fact: DataFrame, measure: str
    ) -> DataFrame:
        key, *attributes = members.columns
        mean_expr = f"try_divide(double(sum({measure})), count({measure}))"
        joined_df = members.join(
            fact.groupBy(key).agg(
                *named_aggregates(fact_rows="count(*)", mean_value=mean_expr)
            ),
            key,
            "left",
        )
        member_exprs = (
            f"'{dimension_name}' AS dimension",
            f"bigint({key}) AS member_id",
            *attributes,
        )
        return joined_df.selectExpr(
            *member_exprs, "coalesce(fact_rows, 0) AS fact_rows", "mean_value"
        )

    fuel_usage = summarize_dimension(
        "fuel",
        fuel_types.select("fuel_id", "name", "category", "is_renewable"),
        generation,
        "mw",
    )
    point_attributes = points.select("point_id", "name", "region_id", "is_offshore")
    member_usage = union_all(
        [
            fuel_usage,
            summarize_dimension(
                "weather_point", point_attributes, weather, "wind_speed_100m"
            ),
        ]
    )
    return member_usage.selectExpr(
        "* EXCEPT (fact_rows, mean_value)", "fact_rows", "mean_value"
    )
