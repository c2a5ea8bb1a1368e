"""Transform capacity documents into actual, outlook and target generating capacity and a status per technology."""

from pyspark.sql import DataFrame

from wattgale.domain import FACTS, TARGET, TECHNOLOGIES
from wattgale.functions.columns import (
    named_aggregates,
    pushdown_barrier,
    literal,
    lookup,
    is_in,
    position_in,
    with_columns,
)
from wattgale.functions.numbers import finite

# Maps the trimmed, lowercased technology names in scenario records to their canonical names.
_TECHNOLOGY_ALIASES = {
    "offshore wind": "Offshore wind",
    "onshore wind": "Onshore wind",
    "solar": "Solar",
    "solar pv": "Solar",
    "battery": "Batteries",
}
_YEAR_PATTERN = literal(r"\A[12]\d{3}\z")
_NUMBER_PATTERN = literal(r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z")
_TRIM_PATTERN = literal(r"(?U)\A\s+|\s+\z")
# This cast can only fail for values that are never summed; `has_overflow` catches oversized values that are.
_DECIMAL_MW = "try_cast(mw AS DECIMAL(38,18))"
# Just below the BIGINT maximum, since totals are stored as BIGINT.
_MAX_MW = 9e18

# The column was renamed between editions. The new name takes precedence whenever it is present, even if null.
_TARGET_MW = """if(map_contains_key(record, 'Installed_Capacity_in_MW'),
                   record['Installed_Capacity_in_MW'], record['Installed Capacity (MW)'])"""


def _parse_number(text_expr: str) -> str:
    return f"if({text_expr} RLIKE {_NUMBER_PATTERN}, try_cast({text_expr} AS DOUBLE), NULL)"


def _with_megawatts(df: DataFrame, text_expr: str) -> DataFrame:
    """Parse `text_expr` into an `mw` column and drop rows where it is not a finite decimal number."""
    return with_columns(df, mw=pushdown_barrier(_parse_number(text_expr))).filter(
        finite("mw")
    )


def has_overflow(year: int = TARGET.year) -> str:
    """Return a SQL predicate for whether a capacity `document` would overflow its totals. It is never null."""

    def abs_sum_expr(records_expr: str, text_expr: str) -> str:
        abs_values = (
            f"transform({records_expr}, record -> abs({_parse_number(text_expr)}))"
        )
        return f"coalesce(aggregate({abs_values}, 0D, (mw, size) -> mw + if({finite('size')}, size, 0)), 0)"

    scenario_records = (
        "filter(edition.value, record -> record['Variable'] = 'Capacity (MW)')"
    )
    year_keys = ("string(try_cast(edition.key AS INT) - 1L)", f"'{year}'")
    edition_total = " + ".join(
        abs_sum_expr(scenario_records, f"replace(record[{key}], ',')")
        for key in year_keys
    )
    fes_total = f"coalesce(aggregate(map_entries(document.fes), 0D, (all_mw, edition) -> all_mw + {edition_total}), 0)"
    return (
        f"({fes_total} + {abs_sum_expr('document.adequacy', _TARGET_MW)} > {_MAX_MW})"
    )


def melt_capacity(documents: DataFrame) -> DataFrame:
    """Unpivot scenario records to one row per record and year with a numeric value, without summing or deduplicating."""
    editions = documents.selectExpr("*", "explode(document.fes) AS (key, records)")
    records = editions.selectExpr("*", "explode(records) AS record").filter(
        "record['Variable'] = 'Capacity (MW)'"
    )
    technology_expr = lookup(
        f"lower(regexp_replace(record['Type'], {_TRIM_PATTERN}, ''))",
        _TECHNOLOGY_ALIASES,
    )
    normalized_df = records.selectExpr(
        "grid_id",
        "window_start",
        "try_cast(key AS INT) AS edition",
        "coalesce(nullif(record['Scenario'], ''), nullif(record['Pathway'], '')) AS scenario",
        f"{technology_expr} AS technology",
        "record",
    ).dropna()
    long_df = normalized_df.selectExpr(
        "*", "explode(record) AS (heading, text)"
    ).filter(f"heading RLIKE {_YEAR_PATTERN}")
    parsed_df = _with_megawatts(
        long_df.selectExpr("*", "try_cast(heading AS INT) AS year"),
        "replace(text, ',')",
    )
    return parsed_df.drop("record", "heading", "text")


def compute_actuals_and_outlook(
    melted_df: DataFrame, year: int = TARGET.year, outlook_prefix: str = "Ten Year"
) -> DataFrame:
    """Compute actual capacity for the year before each edition, and the latest edition's outlook for `year`.

    Scenarios differ slightly even for past years, so the maximum positive total is used as the actual. The outlook
    sums all scenarios whose name starts with `outlook_prefix`.
    """
    edition_key = ["grid_id", "edition", "technology"]
    in_outlook = f"year = {year} AND startswith(scenario, {literal(outlook_prefix)})"
    scenario_totals = melted_df.groupBy(*edition_key, "scenario").agg(
        *named_aggregates(
            window_start="max(window_start)",
            built=f"sum({_DECIMAL_MW}) FILTER (WHERE year = edition - 1)",
            expected=f"sum({_DECIMAL_MW}) FILTER (WHERE {in_outlook})",
        )
    )
    flagged_df = scenario_totals.selectExpr(
        "*", "edition = max(edition) OVER (PARTITION BY grid_id) AS is_newest"
    )
    edition_totals = flagged_df.groupBy(*edition_key).agg(
        *named_aggregates(
            window_start="max(window_start)",
            built="max(built) FILTER (WHERE built > 0)",
            expected="sum(expected) FILTER (WHERE is_newest)",
            label="min(scenario) FILTER (WHERE expected IS NOT NULL)",
        )
    )
    long_df = edition_totals.selectExpr(
        "*",
        f"""stack(2, 'actual', edition - 1, concat('Edition ', edition), built,
                     'outlook', {year}, concat('Edition ', edition, ' ', label), expected)
            AS (basis, year, source_name, total)""",
    )
    return _round_megawatts(long_df)


def extract_capacity_targets(
    documents: DataFrame, year: int = TARGET.year
) -> DataFrame:
    """Return the target capacity per technology for the planning year starting in `year`."""
    records = documents.selectExpr("*", "explode(document.adequacy) AS record")
    target_year_df = records.filter(
        f"record['Future Year'] = '{year}/{(year + 1) % 100:02}'"
    )
    valid_df = with_columns(target_year_df, technology="record['Technology']").filter(
        is_in("technology", TECHNOLOGIES)
    )
    targets = _with_megawatts(valid_df, _TARGET_MW)
    totals = targets.groupBy("grid_id", "technology").agg(
        *named_aggregates(window_start="max(window_start)", total=f"sum({_DECIMAL_MW})")
    )
    return _round_megawatts(
        totals.selectExpr(
            "*",
            "'target' AS basis",
            f"{year} AS year",
            "'Target portfolio' AS source_name",
        )
    )


def _round_megawatts(totals: DataFrame) -> DataFrame:
    rounded_df = totals.filter("total IS NOT NULL").selectExpr(
        "*", "bigint(round(total)) AS capacity_mw"
    )
    return rounded_df.selectExpr(*FACTS["capacity"].columns, "window_start")


def build_capacity_fact(documents: DataFrame, year: int = TARGET.year) -> DataFrame:
    """Build actual, outlook and target MW per technology. Expects parsed documents where `has_overflow` is false."""
    return compute_actuals_and_outlook(melt_capacity(documents), year).unionByName(
        extract_capacity_targets(documents, year)
    )


def capacity_gw(capacity: DataFrame) -> DataFrame:
    """Convert the capacity fact to gigawatts, rounded to one decimal place."""
    gw_expr = "double(round(capacity_mw * 0.001, 1)) AS gw"
    return capacity.selectExpr(
        "grid_id", "technology", "basis", "year", "source_name", gw_expr
    )


def _pivot_by_basis(capacity_gw_df: DataFrame) -> DataFrame:
    """Pivot to one row per grid and technology, keeping those with an actual, an outlook and a target."""
    actual_filter = "FILTER (WHERE basis = 'actual')"
    pivoted_df = capacity_gw_df.groupBy("grid_id", "technology").agg(
        *named_aggregates(
            first_year=f"min(year) {actual_filter}",
            first_gw=f"min_by(gw, year) {actual_filter}",
            built_year=f"max(year) {actual_filter}",
            built_gw=f"max_by(gw, year) {actual_filter}",
            outlook_gw="max(gw) FILTER (WHERE basis = 'outlook')",
            target_gw="max(gw) FILTER (WHERE basis = 'target')",
        )
    )
    return pivoted_df.dropna(subset=["built_gw", "outlook_gw", "target_gw"])


def compute_capacity_status(
    capacity_gw_df: DataFrame, near_target_ratio: float = 0.8
) -> DataFrame:
    """Classify each technology's outlook against its target, and flag the one furthest behind in each grid."""
    # Use integer tenths to avoid floating-point error, so that 2.4 / 3.0 equals 0.8 and equal ratios tie.
    ratios = _pivot_by_basis(capacity_gw_df).selectExpr(
        "* EXCEPT (first_year, first_gw)",
        "(rint(target_gw * 10) - rint(outlook_gw * 10)) / 10 AS shortfall_gw",
        "try_divide(rint(outlook_gw * 10), rint(target_gw * 10)) AS ratio",
    )
    window_spec = f"PARTITION BY grid_id ORDER BY ratio NULLS LAST, {position_in('technology', TECHNOLOGIES)}"
    return with_columns(
        ratios,
        status=f"""CASE WHEN ratio >= 1 THEN 'on pace' WHEN ratio >= {near_target_ratio} THEN 'a little behind'
                        WHEN ratio IS NOT NULL THEN 'well behind' END""",
        is_furthest_behind=f"ratio IS NOT NULL AND row_number() OVER ({window_spec}) = 1",
    )


def compute_capacity_pace(
    capacity_gw_df: DataFrame, year: int = TARGET.year
) -> DataFrame:
    """Compute the build rate (GW/year) from the first to the latest actual, and the rate required through `year`."""
    return _pivot_by_basis(capacity_gw_df).selectExpr(
        "* EXCEPT (outlook_gw, target_gw)",
        "try_divide(built_gw - first_gw, built_year - first_year) AS past_pace",
        f"try_divide(target_gw - built_gw, {year} - built_year) AS needed_pace",
    )
