"""Key, not-null and allowed-value constraints, which file storage does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wattgale.domain import CAPACITY_BASES, Fact
from wattgale.functions.columns import (
    named_aggregates,
    literal,
    lookup,
    is_in,
    union_all,
    with_columns,
)
from wattgale.operators.joins import broadcast_if_small

CAPACITY_KEY = ("technology", "year", "basis")


def enforce_constraints(rows: DataFrame, fact: Fact) -> DataFrame:
    """Add inline checks that fail the job before it writes a fact row that violates a constraint.

    Required columns must not be null, and capacity rows need a unique key and a known basis. The checks run as part
    of the write, so they need no extra pass over the data.
    """
    if fact.name == "capacity":
        is_unique = (
            f"count(*) OVER (PARTITION BY grid_id, {', '.join(CAPACITY_KEY)}) = 1"
        )
        error_expr = "raise_error('capacity has a repeated key or an unknown basis')"
        rows = with_columns(
            rows,
            basis=f"if({is_unique} AND {is_in('basis', CAPACITY_BASES)}, basis, {error_expr})",
        )
    not_null_checks = {
        name: f"coalesce({name}, raise_error('{fact.name}.{name} is null'))"
        for name in fact.required
    }
    return with_columns(rows, **not_null_checks)


def count_violations_per_grid(rows: DataFrame, **counts: str) -> DataFrame:
    """Evaluate one SQL aggregate per rule and return (grid_id, rule, violations) rows."""
    return (
        rows.groupBy("grid_id")
        .agg(*named_aggregates(**counts))
        .unpivot("grid_id", list(counts), "rule", "violations")
    )


def count_duplicate_keys(rows: DataFrame, rule: str, key: Sequence[str]) -> DataFrame:
    """Count duplicate rows per grid, excluding the first occurrence of each key."""
    key_counts = rows.groupBy(*key, "grid_id").agg(*named_aggregates(copies="count(*)"))
    return count_violations_per_grid(key_counts, **{rule: "sum(copies - 1)"})


def with_is_unknown(rows: DataFrame, key_col: str, dimension: DataFrame) -> DataFrame:
    """Add an is_unknown flag for foreign keys with no match in the dimension. Null keys are not flagged."""
    joined_df = rows.join(
        broadcast_if_small(dimension.selectExpr(key_col, "true AS is_known")),
        key_col,
        "left",
    )
    return joined_df.selectExpr(
        *rows.columns, f"{key_col} IS NOT NULL AND is_known IS NULL AS is_unknown"
    )


def build_constraint_report(
    counts: Sequence[DataFrame], rules: Mapping[str, bool], grids: DataFrame
) -> DataFrame:
    """Report violations per grid and rule, including zero counts. `rules` maps each rule to whether it blocks writes."""
    zero_counts = grids.selectExpr(
        "grid_id", f"explode({literal(rules.keys())}) AS rule", "0 AS violations"
    )
    by_grid_rule = union_all([zero_counts, *counts]).groupBy("grid_id", "rule")
    return by_grid_rule.agg(
        *named_aggregates(
            stops_write=lookup("rule", rules), violations="sum(violations)"
        )
    )
