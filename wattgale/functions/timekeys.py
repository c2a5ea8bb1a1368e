"""Strict timestamp parsing and local calendar keys.

All timestamps are TIMESTAMP_NTZ, and nothing here depends on the session time zone.
"""

from pyspark.sql import DataFrame

from wattgale.domain import LOCAL_TIMEZONE
from wattgale.functions.columns import literal, is_in

SEASONS = ("Winter", "Spring", "Summer", "Autumn")


def parse_minute(text: str) -> str:
    """Parse the first 16 characters as yyyy-MM-ddTHH:mm, or return null.

    Checking two separators and letting the cast validate the digits is several times faster than a regex or format.
    """
    has_separators = f"substring({text}, 5, 1) = '-' AND substring({text}, 11, 1) = 'T'"
    return f"if({has_separators}, try_cast(concat(rpad({text}, 16, '?'), ':00') AS TIMESTAMP_NTZ), NULL)"


def parse_second(text: str) -> str:
    """Parse yyyy-MM-dd and HH:mm:ss separated by 'T' or a space, or return null. Surrounding spaces are ignored."""
    pattern = literal(r"\A *\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d *\z")
    return f"if({text} RLIKE {pattern}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def parse_day(text: str) -> str:
    """Parse a string that is exactly yyyy-MM-dd as a date, or return null."""
    ends_with_day = is_in(
        f"substring({text}, 8, 4)", (f"-{day:02}" for day in range(1, 32))
    )
    return f"if({ends_with_day} AND substring({text}, 5, 1) = '-', try_cast({text} AS DATE), NULL)"


def epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp to seconds since 1970-01-01 00:00, without any time zone conversion.

    Calendar functions allocate several Java objects per row, so arithmetic on this value is far cheaper on fact tables.
    """
    return f"to_unix_timestamp({timestamp})"


def local_seconds(utc_timestamp: str, timezone: str = LOCAL_TIMEZONE) -> str:
    """Convert a UTC timestamp to the `epoch_seconds` of the local time in `timezone`."""
    return f"unix_seconds(from_utc_timestamp(timestamp_seconds({epoch_seconds(utc_timestamp)}), {literal(timezone)}))"


def epoch_seconds_to_date(seconds: str) -> str:
    """Convert an `epoch_seconds` value to a date."""
    return f"date_from_unix_date(int(floor({seconds} / 86400)))"


def date_key(day: str) -> str:
    """Convert a date to an integer yyyymmdd key."""
    return f"(year({day}) * 10000 + month({day}) * 100 + day({day}))"


def key_to_date(key: str) -> str:
    """Convert an integer yyyymmdd key to a date."""
    return f"make_date(int({key} DIV 10000), int({key} DIV 100 % 100), {key} % 100)"


def season(month: str) -> str:
    """Map a month number to its meteorological season. Winter is December to February."""
    return f"{literal(SEASONS)}[({month}) % 12 DIV 3]"


def with_local_keys(df: DataFrame, timezone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Add period_start_local, date_key and half_hour (0 to 47), derived from period_start_utc.

    Half-hour slots follow local time, so two are skipped when daylight saving starts and two repeat when it ends.
    """
    return df.selectExpr(
        "*", f"{local_seconds('period_start_utc', timezone)} AS wall_clock"
    ).selectExpr(
        "* EXCEPT (wall_clock)",
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + CAST(wall_clock AS INTERVAL SECOND) AS period_start_local",
        f"{date_key(epoch_seconds_to_date('wall_clock'))} AS date_key",
        "int(pmod(wall_clock, 86400) DIV 1800) AS half_hour",
    )
