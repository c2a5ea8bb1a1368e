"""General helpers for building DataFrames from SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value) -> str:
    """Format a Python constant or iterable as a SQL literal. Datetimes map to TIMESTAMP_NTZ and floats to DOUBLE."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value}'"
        case date():
            return f"DATE '{value}'"
        case float():
            return f"double('{value}')"
        case Iterable():
            return f"array({', '.join(map(literal, value))})"
    return str(value)


def is_in(value: str, choices: Iterable) -> str:
    """Build a predicate that checks whether `value` is one of the given constants."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def lookup(key: str, mapping: Mapping) -> str:
    """Build a CASE expression that looks up `key` in a small constant mapping, giving null if it is missing."""
    cases = " ".join(f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items())
    return f"CASE {key} {cases} END"


def position_in(value: str, choices: Iterable) -> str:
    """Return the 1-based position of `value` in `choices`, or null if it is not found."""
    return lookup(
        value, {choice: position for position, choice in enumerate(choices, start=1)}
    )


def pushdown_barrier(value: str) -> str:
    """Block predicate pushdown so that `value` is evaluated once per row. Must be used as a top-level column.

    Pushdown inlines a column's expression into every predicate that references it, which multiplies the parsing cost.
    Generator output is never inlined, so the value is wrapped in a single-element `explode`.
    """
    return f"explode(array({value}))"


def named_aggregates(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names, for use in `agg`."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, given as keyword arguments that map column names to SQL expressions."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def with_global_aggregates(report: DataFrame, /, **metrics: str) -> DataFrame:
    """Add report-wide aggregates to every row without computing the report twice.

    Only use this for reports whose row count is bounded by a parameter, such as a number of runs or years.
    """
    return report.agg(
        *named_aggregates(rows="collect_list(struct(*))", **metrics)
    ).selectExpr("inline(rows)", *metrics)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
