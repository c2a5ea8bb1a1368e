"""SQL access to the warehouse: temporary views for its tables, marts and checks, plus local time functions."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattgale.functions.columns import literal
from wattgale.operators.quality import quality_gate
from wattgale.plans.export import run_all_checks
from wattgale.plans.marts import Marts
from wattgale.plans.warehouse import Warehouse
from wattgale.session import run_in_parallel

MART_VIEWS = (
    "warehouse_summary",
    "annual_mix",
    "target_pace",
    "capacity_gw",
    "reporting_periods",
    "region_summary",
    "area_prices",
    "region_half_hour",
    "region_profile",
    "wind_bands",
)


def register_views(
    warehouse: Warehouse, now: datetime, marts: Sequence[str] = MART_VIEWS
) -> None:
    """Register the stored tables, the given marts, the checks and three time functions for use in `spark.sql`.

    The data_checks view holds all check results as of `now`, and quality_gate holds the gate result. The functions
    local_time, local_date_key and local_half_hour each take a UTC timestamp. The views are a snapshot of the warehouse,
    so register them again after a load. On a large warehouse, run queries over half-hourly data inside
    `warehouse.read().reading()`.
    """
    facts = warehouse.read()
    all_marts = Marts(facts)
    checks = run_all_checks(facts, now)
    views = {
        **warehouse.stored_tables(),
        **dict(
            zip(
                marts,
                run_in_parallel(
                    warehouse.spark,
                    (partial(getattr, all_marts, name) for name in marts),
                ),
            )
        ),
        "data_checks": checks,
        "quality_gate": quality_gate(checks),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)

    sql_functions = {
        "local_time": (
            "TIMESTAMP_NTZ",
            f"convert_timezone('UTC', '{warehouse.zone}', utc)",
        ),
        "local_date_key": ("INT", "int(replace(string(date(local_time(utc))), '-'))"),
        "local_half_hour": (
            "INT",
            "hour(local_time(utc)) * 2 + int(minute(local_time(utc)) >= 30)",
        ),
    }
    for name, (return_type, body) in sql_functions.items():
        signature = f"{name}(utc TIMESTAMP_NTZ) RETURNS {return_type}"
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}"
        )


def summarize_views(
    spark: SparkSession, marts: Sequence[str] = MART_VIEWS
) -> DataFrame:
    """Return the `row_count` per grid of each registered mart or check view, and the `failing` count for check views."""
    failure_conditions = dict.fromkeys(marts) | {
        "data_checks": "failures > 0",
        "quality_gate": "NOT may_export",
    }
    union_sql = " UNION ALL ".join(
        f"SELECT grid_id, '{view}', 1, int({condition or 'NULL'}) FROM {view}"
        for view, condition in failure_conditions.items()
    )
    return spark.sql(f"""SELECT grid_id, view_name, sum(is_row) AS row_count,
                   if(array_contains({literal(marts)}, view_name), NULL, count_if(fails = 1)) AS failing
            FROM (SELECT grid_id, explode({literal(list(failure_conditions))}) AS view_name, 0 AS is_row, 0 AS fails
                  FROM (SELECT DISTINCT grid_id FROM ledger)
                  UNION ALL {union_sql})
            GROUP BY grid_id, view_name""")
