"""Conform raw records into typed fact tables.

Input records must already have their download's grid_id, window_start, from_utc and until_utc (see
`ledger.current_records`). Results retain window_start so that stored rows can be overwritten per window.
Deduplication uses aggregates, so partial aggregation leaves one row per key and task before the shuffle. When
`num_partitions` is given, the repartition is the only shuffle, and it colocates each grid and year in one partition,
ready to write. In that case the records also need a run_year column (see `ledger.with_run_year`).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wattgale.domain import FACTS, FUEL_IDS, FUELS, INTENSITY_RANGE, LOCAL_TIMEZONE
from wattgale.functions.columns import (
    named_aggregates,
    pushdown_barrier,
    lookup,
    with_columns,
)
from wattgale.functions.numbers import finite, fits_decimal, round_shortest_decimal
from wattgale.functions.packing import pack_columns, unpack_columns
from wattgale.functions.timekeys import parse_minute, parse_second, with_local_keys
from wattgale.operators import capacity
from wattgale.operators.joins import broadcast_if_small, row_count

WEATHER_ARRAY_COLUMNS = (
    "hourly.time",
    "hourly.wind_speed_100m",
    "hourly.shortwave_radiation",
    "hourly.temperature_2m",
)
HAS_WEATHER = " OR ".join(map(finite, ("wind", "radiation", "temperature")))
HAS_PRICE = fits_decimal("rate.p", 7, 3)
IS_MISSING_VERSION = "product IS NULL OR valid_from IS NULL OR valid_to IS NULL"

# The timestamp comes first because it is the most selective column, which speeds up sort-based aggregation.
_GRID_PERIOD_KEY = ("period_start_utc", "grid_id")
REGION_PERIOD_KEY = [*_GRID_PERIOD_KEY, "region_id"]
_GRID_YEAR_KEY = ("run_year", "grid_id")


def in_bounds(time_expr: str) -> str:
    """Return a SQL predicate for whether a timestamp is in the record's [from_utc, until_utc) range."""
    return f"{time_expr} >= from_utc AND {time_expr} < until_utc"


def _parse_and_filter_time(
    records: DataFrame, time_expr: str, output_col: str = "period_start_utc"
) -> DataFrame:
    """Add a parsed timestamp column and drop rows where it is unparseable or out of bounds."""
    return records.selectExpr(
        "*", f"{pushdown_barrier(time_expr)} AS {output_col}"
    ).filter(in_bounds(output_col))


def _repartition_by_grid_year(rows: DataFrame, num_partitions: int | None) -> DataFrame:
    """Repartition by run_year and grid_id if `num_partitions` is given."""
    return rows.repartition(num_partitions, *_GRID_YEAR_KEY) if num_partitions else rows


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    is_repartitioned: bool = False,
    **agg_exprs: str,
) -> DataFrame:
    """Return one row per key, with the given aggregates and the columns derived from its grid and timestamp.

    Set `is_repartitioned` for rows from `_repartition_by_grid_year` to avoid a second shuffle.
    """
    derived_cols = [
        name
        for name in ("window_start", "period_start_local", "date_key", "half_hour")
        if name in rows.columns
    ]
    if is_repartitioned:
        key = list(dict.fromkeys([*_GRID_YEAR_KEY, *key]))
    passthrough_aggs = {
        name: f"max({name})" for name in derived_cols if name not in (*key, *agg_exprs)
    }
    return rows.groupBy(*key).agg(*named_aggregates(**passthrough_aggs, **agg_exprs))


def _select_fact_columns(rows: DataFrame, fact_name: str) -> DataFrame:
    return rows.selectExpr(*FACTS[fact_name].columns, "window_start")


def _is_valid_intensity(intensity_expr: str) -> str:
    return "{} BETWEEN {} AND {}".format(intensity_expr, *INTENSITY_RANGE)


def arrays_aligned(array_cols: Sequence[str]) -> str:
    """Return a SQL predicate for whether all arrays are non-null and of equal length. It is never null."""
    sizes_match = " AND ".join(
        f"array_size({array_cols[0]}) = array_size({other})" for other in array_cols[1:]
    )
    return f"coalesce({sizes_match}, false)"


def national_intensity(
    documents: DataFrame,
    timezone: str = LOCAL_TIMEZONE,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build forecast and actual intensity per half-hour, keeping the first entry and nulling out-of-range values."""
    entries = _repartition_by_grid_year(documents, num_partitions).selectExpr(
        "*", "posexplode(document.data) AS (position, entry)"
    )
    parsed_df = with_local_keys(
        _parse_and_filter_time(entries, parse_minute("entry.from")), timezone
    )
    deduped_df = _deduplicate_by_key(
        parsed_df,
        _GRID_PERIOD_KEY,
        bool(num_partitions),
        reading="min_by(entry.intensity, position)",
    ).selectExpr(
        "*",
        f"if({_is_valid_intensity('reading.forecast')}, reading.forecast, NULL) AS forecast",
        f"if({_is_valid_intensity('reading.actual')}, reading.actual, NULL) AS actual",
        "reading.index AS intensity_index",
    )
    return _select_fact_columns(deduped_df, "national_intensity")


def national_mix(
    documents: DataFrame,
    timezone: str = LOCAL_TIMEZONE,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build each known fuel's share per half-hour, keeping the maximum across duplicates."""
    entries = _repartition_by_grid_year(documents, num_partitions).selectExpr(
        "*", "inline(document.data) AS (period_from, mix)"
    )
    shares = with_local_keys(
        _parse_and_filter_time(entries, parse_minute("period_from")), timezone
    ).selectExpr("*", "inline(mix)")
    valid_df = with_columns(shares, fuel_id=lookup("fuel", FUEL_IDS)).filter(
        "fuel_id IS NOT NULL AND perc IS NOT NULL"
    )
    return _select_fact_columns(
        _deduplicate_by_key(
            valid_df,
            [*_GRID_PERIOD_KEY, "fuel_id"],
            bool(num_partitions),
            share_pct="max(perc)",
        ),
        "national_mix",
    )


def with_failure_reason(documents: DataFrame, source: str) -> DataFrame:
    """Add a `reason` column explaining why a parsed download cannot be loaded, or null if it can.

    The reasons are `unreadable` (any source), `no rows` (national) and `overflow` (capacity totals).
    """
    has_row = f"exists(document.data, entry -> {in_bounds(parse_minute('entry.from'))})"
    source_rules = {
        "national": f"WHEN {has_row} IS NOT TRUE THEN 'no rows'",
        "capacity": f"WHEN {capacity.has_overflow()} THEN 'overflow'",
    }
    return with_columns(
        documents,
        reason=f"CASE WHEN document IS NULL THEN 'unreadable' {source_rules.get(source, '')} END",
    )


def filter_valid_regional(
    records: DataFrame, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Keep regional records with a region, a valid intensity and an in-window timestamp, and add local time keys."""
    valid_df = records.filter(
        f"region_id IS NOT NULL AND {_is_valid_intensity('intensity.forecast')}"
    )
    return with_local_keys(
        _parse_and_filter_time(valid_df, parse_minute("period_from")), timezone
    )


def regional_intensity(
    valid_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Build intensity per half-hour and region, taking the maximum value and label independently across duplicates."""
    agg_exprs = {
        "intensity": "max(intensity.forecast)",
        "intensity_index": "max(intensity.index)",
    }
    deduped_df = _deduplicate_by_key(
        _repartition_by_grid_year(valid_df, num_partitions),
        REGION_PERIOD_KEY,
        bool(num_partitions),
        **agg_exprs,
    )
    return _select_fact_columns(deduped_df, "regional_intensity")


def _with_fuel_share_tenths(valid_df: DataFrame) -> DataFrame:
    """Add a column per fuel with its maximum valid share in the record's generationmix, in tenths of a percent."""
    arrays_df = valid_df.selectExpr(
        "*",
        "inline(array(struct(generationmix.fuel, generationmix.perc))) AS (fuels, percs)",
    )
    arrays_df = with_columns(
        arrays_df, has_repeats="array_size(array_distinct(fuels)) < array_size(fuels)"
    )

    def max_share_expr(fuel: str) -> str:
        # Higher-order functions are interpreted (no codegen), so only use them for arrays with duplicate fuels.
        max_of_duplicates = f"array_max(filter(percs, (perc, i) -> fuels[i] = '{fuel}' AND {fits_decimal('perc', 4, 1)}))"
        return f"if(has_repeats, {max_of_duplicates}, get(percs, int(array_position(fuels, '{fuel}')) - 1))"

    def tenths_expr(fuel: str) -> str:
        return f"if({fits_decimal(fuel, 4, 1)}, int(rint({round_shortest_decimal(fuel, 1)} * 10)), NULL)"

    shares = with_columns(arrays_df, **{fuel: max_share_expr(fuel) for fuel in FUELS})
    return with_columns(shares, **{fuel: tenths_expr(fuel) for fuel in FUELS})


def regional_shares(
    valid_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the regional mix with a column per fuel: its maximum share across duplicates, to one decimal, or null.

    Deduplicating in wide format shuffles one row per half-hour and region instead of one per fuel.
    """
    tenths_df = _with_fuel_share_tenths(valid_df)
    if num_partitions:
        tenths_df = unpack_columns(
            _repartition_by_grid_year(pack_columns(tenths_df, FUELS), num_partitions),
            FUELS,
        )
    deduped_df = _deduplicate_by_key(
        tenths_df,
        REGION_PERIOD_KEY,
        bool(num_partitions),
        **{fuel: f"max({fuel})" for fuel in FUELS},
    )
    return with_columns(
        deduped_df.dropna(how="all", subset=FUELS),
        **{fuel: f"{fuel} / 10D" for fuel in FUELS},
    )


def pivot_mix_shares(
    mix: DataFrame, key: Sequence[str] = REGION_PERIOD_KEY
) -> DataFrame:
    """Pivot (fuel_id, share_pct) rows, such as the regional_mix fact, to the wide format of `regional_shares`."""
    # Cast shares to double only after the shuffle, since decimals compress better.
    agg_exprs = {
        fuel: f"double(max(share_pct) FILTER (WHERE fuel_id = {FUEL_IDS[fuel]}))"
        for fuel in FUELS
    }
    if {"date_key", "half_hour"} <= set(mix.columns) - set(key):
        # Packing both keys prevents per-mart column pruning, so marts in one query can reuse this scan and shuffle.
        packed_key = "max(date_key * 100L + half_hour)"
        agg_exprs = {
            "date_key": f"int({packed_key} DIV 100)",
            "half_hour": f"int({packed_key} % 100)",
            **agg_exprs,
        }
    return _deduplicate_by_key(mix, key, **agg_exprs)


def _unpivot_fuels(wide_df: DataFrame) -> DataFrame:
    """Unpivot the fuel columns to (fuel_id, value) rows, dropping null values."""
    long_df = wide_df.selectExpr(
        "*", f"posexplode(array({', '.join(FUELS)})) AS (position, value)"
    )
    return long_df.filter("value IS NOT NULL").selectExpr(
        "*", "position + 1 AS fuel_id"
    )


def regional_mix(shares: DataFrame) -> DataFrame:
    """Unpivot the output of `regional_shares` into a fact with one row per half-hour, region and fuel."""
    # Cast via an interval: a double-to-decimal cast goes through a string, and decimal multiplication is slow.
    share_expr = "CAST(int(rint(value * 10)) * INTERVAL '0.1' SECOND AS DECIMAL(4,1))"
    return _select_fact_columns(
        with_columns(_unpivot_fuels(shares), share_pct=share_expr), "regional_mix"
    )


def explode_weather_hours(records: DataFrame) -> DataFrame:
    """Explode records with aligned hourly arrays into rows of raw time, wind, radiation and temperature."""
    return records.filter(arrays_aligned(WEATHER_ARRAY_COLUMNS)).selectExpr(
        "*",
        f"inline(arrays_zip({', '.join(WEATHER_ARRAY_COLUMNS)})) AS (time, wind, radiation, temperature)",
    )


def build_weather(records: DataFrame) -> DataFrame:
    """Build hourly wind, radiation and temperature per point, keeping duplicates and dropping hours with no readings."""
    readings = explode_weather_hours(records).filter(HAS_WEATHER)
    typed_df = _parse_and_filter_time(
        readings, parse_minute("time"), "hour_start_utc"
    ).selectExpr(
        "*",
        "try_cast(wind AS DECIMAL(4,1)) AS wind_speed_100m",
        "try_cast(try_cast(radiation AS DECIMAL(10,0)) AS INT) AS solar_radiation",
        "try_cast(temperature AS DECIMAL(4,1)) AS temperature_c",
    )
    return _select_fact_columns(typed_df, "weather")


def get_rejected_weather(records: DataFrame) -> DataFrame:
    """Return the weather records whose hourly arrays are missing or differ in length."""
    return records.filter(f"NOT {arrays_aligned(WEATHER_ARRAY_COLUMNS)}")


def build_generation(
    records: DataFrame,
    timezone: str = LOCAL_TIMEZONE,
    apply_layout: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Build MW per half-hour and fuel, adding embedded wind to wind. Duplicates and negative values are kept.

    `apply_layout` can repartition and sort the records after timestamp parsing and before the fuels are unpivoted.
    """
    long_df = _unpivot_fuels(
        with_local_keys(
            apply_layout(_parse_and_filter_time(records, parse_second("period_from"))),
            timezone,
        )
    )
    to_decimal = "try_cast({} AS DECIMAL(8,1))".format
    total_wind = to_decimal(
        f"{to_decimal('value')} + coalesce({to_decimal('wind_emb')}, 0)"
    )
    mw_expr = f"if(fuel_id = {FUEL_IDS['wind']}, {total_wind}, {to_decimal('value')})"
    return _select_fact_columns(
        with_columns(long_df, mw=pushdown_barrier(mw_expr)).filter("mw IS NOT NULL"),
        "generation",
    )


def _with_region_and_validity_bounds(
    records: DataFrame, regions: DataFrame
) -> DataFrame:
    joined_df = records.join(
        broadcast_if_small(regions, rows=row_count(regions)), "tariff_letter"
    )
    return with_columns(
        joined_df,
        from_utc="greatest(from_utc, valid_from)",
        until_utc="least(until_utc, valid_to)",
    )


def explode_rates(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Explode the rates of known tariff letters, adding the region and clipping bounds to the version's validity."""
    return _with_region_and_validity_bounds(records, regions).selectExpr(
        "*", "posexplode(rates) AS (position, rate)"
    )


def build_prices(
    records: DataFrame,
    regions: DataFrame,
    timezone: str = LOCAL_TIMEZONE,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build prices per half-hour and region, keeping the first valid rate within its tariff version's validity period.

    Records are repartitioned before the rates are exploded, with timestamps and prices held in two arrays.
    """
    # Integer thousandths compress better than doubles and cast to decimal without a string conversion.
    thousandths_expr = f"transform(rates, rate -> if({HAS_PRICE}, int(rint({round_shortest_decimal('rate.p', 3)} * 1000)), NULL))"
    arrays_df = _repartition_by_grid_year(
        with_columns(
            _with_region_and_validity_bounds(records, regions),
            time="rates.from",
            thousandths=thousandths_expr,
        ),
        num_partitions,
    )
    rates = arrays_df.selectExpr(
        "*", "posexplode(arrays_zip(time, thousandths)) AS (position, rate)"
    )
    valid_df = _parse_and_filter_time(
        rates.filter("rate.thousandths IS NOT NULL"), parse_minute("rate.time")
    )
    # Encode document order as a single BIGINT, which is cheaper to compare than a struct.
    sort_key = "shiftleft(bigint(entry_no), 32) + position"
    deduped_df = _deduplicate_by_key(
        with_columns(valid_df, place=sort_key, thousandths="rate.thousandths"),
        REGION_PERIOD_KEY,
        bool(num_partitions),
        price_p_kwh="CAST(min_by(thousandths, place) * 0.001BD AS DECIMAL(7,3))",
        product_code="min_by(product, place)",
    )
    return _select_fact_columns(with_local_keys(deduped_df, timezone), "prices")


def get_rejected_prices(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the price records whose tariff letter matches no region."""
    return records.join(
        broadcast_if_small(regions, rows=row_count(regions)),
        "tariff_letter",
        "left_anti",
    )


def get_reported_periods(feed: DataFrame, timezone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Return each distinct half-hour in a grid's regional feed, with its local time keys and `records` count."""
    timestamp_counts = feed.groupBy("grid_id", "period_from").count()
    parsed_df = with_columns(
        timestamp_counts, period_start_utc=pushdown_barrier(parse_minute("period_from"))
    )
    by_period = parsed_df.filter("period_start_utc IS NOT NULL").groupBy(
        "grid_id", "period_start_utc"
    )
    return with_local_keys(
        by_period.agg(*named_aggregates(records="sum(count)")), timezone
    ).select(
        "grid_id",
        "period_start_utc",
        "period_start_local",
        "date_key",
        "half_hour",
        "records",
    )
