"""Row counts and load reports for the warehouse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wattgale.domain import FACTS, SOURCES, get_fact_names
from wattgale.functions.columns import (
    named_aggregates,
    literal,
    lookup,
    union_all,
    with_columns,
)
from wattgale.operators.ledger import summarize_ledger


def count_rows_per_window(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Scan the given fact tables and return row_count per `fact` and window. Empty windows are omitted."""
    names = dict(enumerate(name for name in facts if name in FACTS))
    df = union_all(
        facts[name].selectExpr("grid_id", "window_start", f"{i} AS number")
        for i, name in names.items()
    )
    return (
        df.groupBy(*df.columns)
        .count()
        .selectExpr(
            "grid_id",
            f"{lookup('number', {i: FACTS[name].source for i, name in names.items()})} AS source",
            "window_start",
            f"{lookup('number', names)} AS fact",
            "count AS row_count",
        )
    )


def with_source_row_counts(
    df: DataFrame, counts: DataFrame, by: Sequence[str] = ("grid_id",)
) -> DataFrame:
    """Add row_count, the sum of `counts` over all fact tables loaded from a row's `source`, grouped on `by`."""
    totals = counts.groupBy(*by, "source").agg(
        *named_aggregates(row_count="sum(row_count)")
    )
    return df.join(totals, [*by, "source"], "left").selectExpr(
        *df.columns, "coalesce(row_count, 0) AS row_count"
    )


def explode_facts(windows: DataFrame) -> DataFrame:
    """Explode each row into one row per `fact` loaded from its source."""
    fact_names_expr = lookup(
        "source", {source: get_fact_names(source) for source in SOURCES}
    )
    return with_columns(windows, fact=f"explode({fact_names_expr})")


def build_load_report(counts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report, per grid and fact table, the stored row count and the number of source windows that failed to load."""
    sources = with_columns(
        ledger.select("grid_id").distinct(),
        source=f"explode({literal(SOURCES.keys())})",
    )
    failure_counts = ledger.groupBy("grid_id", "source").agg(
        *named_aggregates(failed_windows="count(failure)")
    )
    combined = union_all([explode_facts(union_all([sources, failure_counts])), counts])
    return combined.groupBy("grid_id", "fact").agg(
        *named_aggregates(
            row_count="coalesce(sum(row_count), 0)",
            failed_windows="coalesce(sum(failed_windows), 0)",
        )
    )


def summarize_warehouse_status(counts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Summarize total and pending windows, date range, compressed size and stored fact_rows per grid and source."""
    return with_source_row_counts(
        summarize_ledger(ledger).drop("sources"), counts
    ).withColumnRenamed("row_count", "fact_rows")


def warehouse_summary(
    counts: DataFrame, ledger: DataFrame, time_ranges: DataFrame
) -> DataFrame:
    """Return one row per grid with its generation time range, fact table row counts and download statistics."""
    time_aggs = {
        column: f"max({column})" for column in ("first_period_utc", "last_period_utc")
    }
    row_count_sql = "coalesce(sum(row_count) FILTER (WHERE fact = '{}'), 0)".format
    row_count_aggs = {
        f"{name}_rows": row_count_sql(name) for name in ("generation", *FACTS)
    }
    ledger_aggs = {
        "sources": "max(sources)",
        "api_downloads": "max(windows)",
        "mib_compressed": "max(mib_compressed)",
    }
    combined = union_all([summarize_ledger(ledger, ["grid_id"]), counts, time_ranges])
    return combined.groupBy("grid_id").agg(
        *named_aggregates(**time_aggs, **row_count_aggs, **ledger_aggs)
    )


def build_reload_report(
    changes: DataFrame, before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Report row counts before and after a load, per fact table, for the windows `ledger.diff_ledgers` marks as changed."""
    join_keys = ["grid_id", "fact", "window_start"]
    report = explode_facts(changes.filter("action <> 'kept'"))
    for column, facts in (("rows_before", before), ("rows_after", after)):
        counts = count_rows_per_window(facts).selectExpr(
            *join_keys, f"row_count AS {column}"
        )
        report = report.join(counts, join_keys, "left").fillna(0, [column])
    return report.selectExpr(
        *join_keys,
        "download_id",
        "rows_before",
        "rows_after",
        "loaded_at IS NOT NULL AS loaded",
    )
