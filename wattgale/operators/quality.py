"""Data quality checks on the fact tables, the export quality gate, and detailed failure reports.

Checks are declarative. All checks on a fact table run in a single scan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from wattgale.domain import CAPACITY_BASES, FUEL_IDS, INTENSITY_RANGE, TECHNOLOGIES
from wattgale.functions.columns import (
    named_aggregates,
    literal,
    union_all,
    with_columns,
)
from wattgale.functions.timekeys import epoch_seconds_to_date, epoch_seconds

# The grouping column within a grid, for tables that are not grouped by half-hour.
_GROUP_COLUMN_BY_TABLE = {"weather": "hour_start_utc", "capacity": "technology"}


def _get_group_column(table: str) -> str:
    return _GROUP_COLUMN_BY_TABLE.get(table, "period_start_utc")


def _half_hours_between(start: str, end: str) -> str:
    """Return SQL for the number of whole half-hours between two timestamps."""
    return f"({epoch_seconds(end)} - {epoch_seconds(start)}) DIV 1800"


@dataclass(frozen=True)
class Check:
    """A data quality check that counts failures per grid.

    `measures` maps each input table to a SQL aggregate over the rows of one group. `failures` is a SQL aggregate
    over a grid's groups, with {found} as a placeholder for that measure. The result is added to `baseline`, which is
    also the failure count for a grid with no rows. Set `grouped` if the result depends on how rows are grouped.
    """

    name: str
    is_blocking: bool
    measures: Mapping[str, str]
    failures: str = "sum({found})"
    baseline: int | None = 0
    grouped: bool = False


@dataclass(frozen=True)
class PeriodRule:
    """The expected value of an aggregate over each half-hour or hour in a table, with `slack` as the tolerance."""

    name: str
    table: str
    measure: str
    expected: int
    slack: int = 0

    def is_broken(self, actual_expr: str) -> str:
        return f"abs({actual_expr} - {self.expected}) > {self.slack}"

    def as_check(self) -> Check:
        failures_expr = f"count_if({self.is_broken('{found}')})"
        return Check(
            self.name, False, {self.table: self.measure}, failures_expr, grouped=True
        )


PERIOD_RULES = (
    PeriodRule("mix_total", "national_mix", "sum(share_pct)", 100, slack=2),
    PeriodRule("region_coverage", "regional_intensity", "count(*)", 18),
    PeriodRule("weather_coverage", "weather", "count(*)", 15),
    PeriodRule("price_coverage", "prices", "count(*)", 14),
)


def row_condition_check(name: str, is_blocking: bool, **conditions: str) -> Check:
    """Build a check that counts the rows matching each table's failure condition."""
    return Check(
        name,
        is_blocking,
        {table: f"count_if({condition})" for table, condition in conditions.items()},
    )


def not_empty_check(name: str, table: str) -> Check:
    """Build a blocking check that reports one failure for a grid with no rows in `table`."""
    return Check(name, True, {table: "count(*)"}, "-1", baseline=1)


def no_gaps_check(name: str, table: str) -> Check:
    """Build a warning check that counts missing half-hours in a grid's time range, or gives null if it has no rows."""
    missing_count = f"{_half_hours_between('min(period_start_utc)', 'max(period_start_utc)')} + 1 - count(*)"
    return Check(
        name, False, {table: "count(*)"}, missing_count, baseline=None, grouped=True
    )


def build_blocking_checks(
    price_range: tuple[float, float] = (-100, 500)
) -> list[Check]:
    """Build the checks whose failure means that the warehouse itself is invalid or incomplete."""
    out_of_range = "NOT BETWEEN {} AND {}".format(*INTENSITY_RANGE)
    return [
        row_condition_check("pending_loads", True, pending="true"),
        not_empty_check("national_empty", "national_intensity"),
        row_condition_check(
            "intensity_range",
            True,
            national_intensity=f"forecast {out_of_range} OR actual {out_of_range}",
            regional_intensity=f"intensity {out_of_range}",
        ),
        row_condition_check(
            "price_range",
            True,
            prices="price_p_kwh NOT BETWEEN {} AND {}".format(*price_range),
        ),
        not_empty_check("generation_empty", "generation"),
        Check(
            "capacity_incomplete",
            True,
            {"capacity": "size(collect_set(basis))"},
            f"-count_if({{found}} = {len(CAPACITY_BASES)})",
            baseline=len(TECHNOLOGIES),
            grouped=True,
        ),
    ]


def build_warning_checks(
    now: datetime, grace_period: timedelta = timedelta(days=7)
) -> list[Check]:
    """Build the checks for gaps and anomalies in the source data. Actuals may arrive up to `grace_period` late."""
    may_be_negative = f"fuel_id IN ({FUEL_IDS['storage']}, {FUEL_IDS['imports']})"
    is_overdue = f"period_start_utc < {literal(now - grace_period)}"
    return [
        no_gaps_check("national_gaps", "national_intensity"),
        no_gaps_check("generation_gaps", "generation"),
        row_condition_check(
            "late_actuals", False, national_intensity=f"actual IS NULL AND {is_overdue}"
        ),
        row_condition_check(
            "negative_generation", False, generation=f"mw < 0 AND NOT {may_be_negative}"
        ),
        *(rule.as_check() for rule in PERIOD_RULES),
    ]


def _check_rows_sql(checks: Sequence[Check], counts: Sequence[str]) -> str:
    """Return a SQL `stack` expression that produces one row per check with its failure count."""
    rows = (
        f"'{check.name}', {check.is_blocking}, bigint({count})"
        for check, count in zip(checks, counts)
    )
    return f"stack({len(checks)}, {', '.join(rows)}) AS (check_name, is_blocking, failures)"


def _run_table_checks(table: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    group_keys = (
        [_get_group_column(table), "grid_id"]
        if any(check.grouped for check in checks)
        else ["grid_id"]
    )
    measures = df.groupBy(*group_keys).agg(
        *named_aggregates(**{check.name: check.measures[table] for check in checks})
    )
    failure_counts = measures.groupBy("grid_id").agg(
        *named_aggregates(
            **{check.name: check.failures.format(found=check.name) for check in checks}
        )
    )
    return failure_counts.selectExpr(
        "grid_id", _check_rows_sql(checks, [check.name for check in checks])
    )


def run_checks(
    checks: Sequence[Check], tables: Mapping[str, DataFrame], grids: DataFrame
) -> DataFrame:
    """Run the checks and return one row per grid and check with its number of `failures`.

    `tables` holds the fact tables by name, plus the ledger's unloaded windows under "pending".
    """
    results = [
        grids.selectExpr(
            "grid_id",
            _check_rows_sql(checks, [literal(check.baseline) for check in checks]),
        )
    ]
    for name in sorted({table for check in checks for table in check.measures}):
        results.append(
            _run_table_checks(
                name,
                tables[name],
                [check for check in checks if name in check.measures],
            )
        )
    return (
        union_all(results)
        .groupBy("grid_id", "check_name", "is_blocking")
        .agg(*named_aggregates(failures="sum(failures)"))
    )


def filter_failed_checks(results: DataFrame) -> DataFrame:
    """Filter the output of `run_checks` to failed checks. A null failure count is treated as a pass."""
    return results.filter("failures > 0")


def quality_gate(results: DataFrame) -> DataFrame:
    """Return each grid's pass and fail counts, the names of its failed checks, and a `may_export` flag."""
    with_status = results.selectExpr("*", "(failures > 0) IS TRUE AS failed")
    return with_status.groupBy("grid_id").agg(
        *named_aggregates(
            blocking_passed="int(count_if(is_blocking AND NOT failed))",
            blocking_failed="int(count_if(is_blocking AND failed))",
            warnings="int(count_if(failed AND NOT is_blocking))",
            failed_checks="array_join(sort_array(collect_list(check_name) FILTER (WHERE failed)), ',')",
            may_export="NOT bool_or(is_blocking AND failed)",
        )
    )


def find_incomplete_periods(
    tables: Mapping[str, DataFrame], rules: Sequence[PeriodRule] = PERIOD_RULES
) -> DataFrame:
    """Return the half-hours and hours that violate a rule, with the `found` and `expected` values."""

    def find_violations(rule: PeriodRule) -> DataFrame:
        time_column = _get_group_column(rule.table)
        periods = (
            tables[rule.table]
            .groupBy(time_column, "grid_id")
            .agg(*named_aggregates(found=rule.measure))
        )
        return periods.filter(rule.is_broken("found")).selectExpr(
            "grid_id",
            f"'{rule.name}' AS check_name",
            f"{time_column} AS period_start_utc",
            "double(found) AS found",
            f"{rule.expected} AS expected",
        )

    return union_all(find_violations(rule) for rule in rules)


def find_gaps(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each range of missing half-hours in the given fact tables, from gap_start to gap_end (exclusive).

    Adjacent timestamps are first compared within monthly partitions. Only the first and last timestamp of each month
    then enter a grid-wide window, which finds the gaps that cross month boundaries.
    """
    fact_times = (
        facts[name].selectExpr(
            "grid_id", f"'{name}' AS fact", "period_start_utc AS time"
        )
        for name in facts
    )
    times = with_columns(
        union_all(fact_times).distinct(),
        month=f"trunc({epoch_seconds_to_date(epoch_seconds('time'))}, 'month')",
    )
    month_window = "OVER (PARTITION BY grid_id, fact, month ORDER BY time)"
    neighbours = with_columns(
        times, earlier=f"lag(time) {month_window}", later=f"lead(time) {month_window}"
    )
    is_boundary = "earlier IS NULL OR later IS NULL"
    gap_size = f"{_half_hours_between('earlier', 'time')} - 1"
    boundary_window = f"OVER (PARTITION BY grid_id, fact, if({is_boundary}, NULL, month) ORDER BY time)"
    candidates = neighbours.filter(f"{is_boundary} OR {gap_size} > 0")
    gaps = with_columns(
        candidates, earlier=f"coalesce(earlier, lag(time) {boundary_window})"
    ).filter(f"{gap_size} > 0")
    return gaps.selectExpr(
        "grid_id",
        "fact",
        "earlier + INTERVAL 30 MINUTES AS gap_start",
        "time AS gap_end",
        f"{gap_size} AS missing",
    )
