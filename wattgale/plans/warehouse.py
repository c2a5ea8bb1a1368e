"""The Parquet warehouse: a ledger, four dimension tables and eight fact tables.

    <root>/ledger/version=N, <root>/dim_*/version=N    full snapshots
    <root>/<fact>/load=<id>/window_year=<year>          rows written by one load, sorted by grid and time
    <root>/rejected/<source>/load=<id>                  feed rows rejected by that load

A load appends the rows for its windows, then commits by pointing their ledger entries at its load ID. That single
write atomically replaces the windows across all facts, even when a reload is empty. Readers see the previous rows
until the commit, so an interrupted load needs no rollback, and loads never rewrite or delete existing data.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import datetime
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from wattgale.domain import FACTS, LOCAL_TIMEZONE, SOURCES
from wattgale.functions.columns import (
    named_aggregates,
    literal,
    union_all,
    with_columns,
)
from wattgale.operators import (
    conform,
    constraints,
    dimensions,
    freshness,
    inventory,
    ledger,
)
from wattgale.operators.joins import broadcast_if_small
from wattgale.plans import layout
from wattgale.plans.facts import FALLIBLE_SOURCES, READINGS_PER_TASK, Facts, FeedFacts
from wattgale.session import run_in_parallel, locked_cached_property
from wattgale.sources.storage import (
    SnapshotTable,
    children,
    create_empty_df,
    exists,
    materialise,
)
from wattgale.sources.tables import SCHEMAS, Tables

# The download columns are followed by the ingestion batch, the load failure reason, the load holding the window's
# current rows, the row counts per fact, and the earlier loads that still hold superseded rows for the window.
LEDGER_SCHEMA = (
    "grid_id BIGINT, source STRING, window_start DATE, window_end DATE, download_id BIGINT, compressed_bytes BIGINT, "
    "fetched_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, arrival INT, failure STRING, load_id STRING, "
    "row_counts ARRAY<STRUCT<fact: STRING, row_count: BIGINT>>, replaced_loads ARRAY<STRING>"
)
_LOAD_STATE_COLUMNS = ("failure", "load_id", "row_counts", "replaced_loads")

_DIMENSION_SCHEMAS = {
    "dim_date": (
        "date_key INT, day DATE, year INT, month INT, month_name STRING, day_of_week INT, day_name STRING, "
        "is_weekend BOOLEAN, season STRING"
    ),
    "dim_region": SCHEMAS["grid_regions"],
    "dim_weather_point": dimensions.WEATHER_POINTS.schema,
    "dim_fuel": dimensions.FUEL_TYPES.schema,
}
_LOAD_DIR_PREFIX = "load="


def _get_stored_schema(fact_name: str) -> str:
    return f"{FACTS[fact_name].schema}, window_start DATE"


def _prepare_for_rewrite(rows: DataFrame, fact_name: str) -> DataFrame:
    """Rebalance and sort stored rows for `layout.write`. The regional mix is pivoted by fuel for both steps."""
    if fact_name != "regional_mix":
        return layout.arranged(rows)
    # Include window_start in the key: overlapping windows loaded separately each have rows for the same half-hour.
    shares = conform.pivot_mix_shares(
        rows, [*conform.REGION_PERIOD_KEY, "window_start"]
    )
    return conform.regional_mix(layout.arranged(shares))


class Warehouse:
    """A single-writer warehouse under `root`. `facts` can select a subset of fact tables, which must never change."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        facts: Iterable[str] = FACTS,
        zone: str = LOCAL_TIMEZONE,
    ):
        self.spark = spark
        self.root = root
        self.fact_names = list(facts)
        self.zone = zone
        self.ledger = SnapshotTable(spark, f"{root}/ledger", LEDGER_SCHEMA)
        self.dimensions = {
            name: SnapshotTable(spark, f"{root}/{name}", schema)
            for name, schema in _DIMENSION_SCHEMAS.items()
        }

    def load_folder(self, table: str, load_id: str) -> str:
        """Return the path of a table's partition for the given load."""
        return f"{self.root}/{table}/{_LOAD_DIR_PREFIX}{load_id}"

    def read_loads(self, fact_name: str, load_ids: Sequence[str]) -> DataFrame:
        """Read a fact's rows from the given loads, including superseded rows, with `load` and `window_year` columns."""
        schema = f"{_get_stored_schema(fact_name)}, load STRING, window_year INT"
        if not load_ids:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{fact_name}"
        )
        return reader.parquet(
            *(self.load_folder(fact_name, load_id) for load_id in load_ids)
        )

    def set_up(
        self,
        tables: Tables,
        fuels: DataFrame | None = None,
        weather_points: DataFrame | None = None,
    ) -> None:
        """Create the ledger and facts if absent, add missing dates to `dim_date` and refresh the other dimensions.

        If provided, `fuels` and `weather_points` overwrite their dimensions once both have been validated; see
        `dimensions` for the allowed columns. Otherwise, the default fuels and the feed's weather points are merged
        with any previously provided members.
        """
        if fuels is not None:
            fuels = dimensions.FUEL_TYPES.validated(fuels)
        if weather_points is not None:
            weather_points = dimensions.WEATHER_POINTS.validated(weather_points)

        def create_fact(name: str) -> None:
            create_empty_df(self.spark, _get_stored_schema(name)).write.parquet(
                self.load_folder(name, "empty")
            )

        def extend_calendar(table: SnapshotTable) -> None:
            missing_dates = dimensions.build_calendar(self.spark).join(
                table.read_or_empty(), "date_key", "left_anti"
            )
            if not table.current() or not missing_dates.isEmpty():
                table.replace(table.read_or_empty().unionByName(missing_dates))

        def refresh_dimension(
            table: SnapshotTable, members: DataFrame | None, defaults: DataFrame
        ) -> None:
            if members is None:
                custom_members = table.read_or_empty().filter("name IS NOT NULL")
                members = union_all(
                    [
                        custom_members,
                        defaults.join(custom_members, defaults.columns[0], "left_anti"),
                    ]
                )
            table.replace(members)

        dim_tables = self.dimensions
        feed_points = dimensions.build_weather_point_dimension(tables["weather_feed"])
        tasks = [
            partial(extend_calendar, dim_tables["dim_date"]),
            partial(dim_tables["dim_region"].replace, tables["grid_regions"]),
            partial(
                refresh_dimension,
                dim_tables["dim_weather_point"],
                weather_points,
                feed_points,
            ),
            partial(
                refresh_dimension,
                dim_tables["dim_fuel"],
                fuels,
                dimensions.build_fuel_dimension(self.spark),
            ),
            *(
                partial(create_fact, name)
                for name in self.fact_names
                if not exists(self.spark, f"{self.root}/{name}")
            ),
        ]
        if not self.ledger.current():
            tasks.append(partial(self.ledger.replace, self.ledger.read_or_empty()))
        run_in_parallel(self.spark, tasks)

    def _logged(self, downloads: DataFrame) -> DataFrame:
        return ledger.upsert(
            self.ledger.read_or_empty(),
            downloads,
            keep=_LOAD_STATE_COLUMNS,
            carry=["arrival"],
        )

    def log(self, downloads: DataFrame) -> None:
        """Upsert downloads into the ledger. New windows and windows with a newer download become pending."""
        self.ledger.replace(self._logged(downloads))

    def _pending(self, entries: DataFrame) -> DataFrame:
        return ledger.filter_by_sources(
            entries, *{FACTS[name].source for name in self.fact_names}
        ).filter("loaded_at IS NULL")

    def begin_load(self, tables: Tables, only: str = "true") -> "Load":
        """Start a load for the pending ledger entries that match the `only` predicate and have downloads in `tables`."""
        version = self.ledger.current()
        entries = self.ledger.read()
        pending = self._pending(entries).filter(only)
        if tables.arrivals:
            tables = tables.of_arrivals(
                [row.arrival for row in pending.select("arrival").distinct().collect()]
            )
        return Load(
            self,
            tables,
            version,
            entries,
            pending.join(tables["downloads"], "download_id", "left_semi"),
        )

    def log_and_load(self, tables: Tables, now: datetime) -> None:
        """Atomically `log` and `load` the downloads in `tables`, using a single ledger write."""
        version = self.ledger.current()
        entries = self._logged(tables["downloads"])
        pending = self._pending(entries)
        windows_to_load = (
            pending.join(tables["downloads"], "download_id", "left_semi")
            if version
            else pending
        )
        load = Load(self, tables, version, entries, windows_to_load)
        load.write(self.fact_names)
        load.commit(now)

    def load(self, tables: Tables, now: datetime, only: str = "true") -> None:
        """Load pending windows, replacing their previous rows. Failed windows keep their rows and remain pending."""
        load = self.begin_load(tables, only)
        if load.sources:
            load.write(self.fact_names)
            load.commit(now)

    def read(self) -> "StoredFacts":
        """Return a snapshot of the facts at the current ledger version, unaffected by later loads."""
        return StoredFacts(self, self.ledger.read())

    def stored_tables(self) -> dict[str, DataFrame]:
        """Return all warehouse tables, keyed by name."""
        facts = self.read()
        return {
            "ledger": facts.windows,
            **{name: table.read() for name, table in self.dimensions.items()},
            **{name: facts[name].drop("window_start") for name in self.fact_names},
        }

    def compact(self) -> None:
        """Compact each fact's current rows into two new loads: one for settled windows and one for open windows.

        Subsequent reads scan fewer files and need no anti-join. Only open windows are expected to be reloaded, so the
        large settled load stays compact.
        """
        version = self.ledger.current()
        facts = self.read()
        run_id = uuid.uuid4().hex
        is_open = f"loaded_at IS NULL OR NOT {freshness.is_settled()}"
        open_facts = facts.only(facts.windows.filter(is_open))
        n_open = open_facts.windows.count()

        def get_settled_rows(name: str) -> DataFrame:
            open_windows = broadcast_if_small(
                ledger.filter_by_sources(open_facts.windows, FACTS[name].source),
                rows=n_open,
            )
            return facts[name].join(
                open_windows, ["grid_id", "window_start"], "left_anti"
            )

        def rewrite_fact(name: str, state: str) -> None:
            rows = open_facts[name] if state == "open" else get_settled_rows(name)
            layout.write(
                _prepare_for_rewrite(rows, name),
                self.load_folder(name, f"{run_id}-{state}"),
            )

        tasks = (
            partial(rewrite_fact, name, state)
            for name in self.fact_names
            for state in ("settled", "open")
        )
        with layout.write_settings(self.spark):
            run_in_parallel(self.spark, tasks)
        load_id_expr = f"CASE WHEN load_id IS NULL THEN NULL WHEN {is_open} THEN '{run_id}-open' ELSE '{run_id}-settled' END"
        self.ledger.require_current(version)
        self.ledger.replace(
            with_columns(
                facts.windows,
                load_id=load_id_expr,
                replaced_loads="CAST(NULL AS ARRAY<STRING>)",
            )
        )

    def footprint(self) -> DataFrame:
        """Count the `stored_rows` (including superseded rows) and `files` that a read scans, per grid and fact."""
        loads = self.read().loads

        def compute_storage_stats(name: str) -> DataFrame:
            # Hash the file path: every row is grouped by file, and an integer key is much cheaper than a string.
            stored_rows = self.read_loads(name, list(loads[FACTS[name].source]))
            rows = with_columns(stored_rows, file="xxhash64(input_file_name())")
            aggregates = named_aggregates(
                fact=f"'{name}'", stored_rows="count(*)", files="count(DISTINCT file)"
            )
            return rows.groupBy("grid_id").agg(*aggregates)

        return union_all(map(compute_storage_stats, self.fact_names))

    def unused_folders(self) -> list[str]:
        """List folders the current ledger no longer needs. A retention job may delete them when no other job is running."""
        facts = self.read()
        folders = [
            folder
            for table in (self.ledger, *self.dimensions.values())
            for folder in table.outdated()
        ]
        for name in self.fact_names:
            load_ids = (
                child.removeprefix(_LOAD_DIR_PREFIX)
                for child in children(
                    self.spark, f"{self.root}/{name}", _LOAD_DIR_PREFIX
                )
            )
            folders += [
                self.load_folder(name, load_id)
                for load_id in load_ids
                if load_id not in facts.loads[FACTS[name].source]
            ]
        return folders


class Load:
    """A single attempt to load the `pending` subset of `entries`, which are based on the given ledger `version`.

    Writes are not visible to readers until `commit`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        tables: Tables,
        version: str | None,
        entries: DataFrame,
        pending: DataFrame,
    ):
        self.id = uuid.uuid4().hex
        self._warehouse = warehouse
        self._ledger_version = version
        self._entries = entries
        windows = pending.selectExpr(*ledger.LEDGER_COLUMNS, "arrival")
        self._facts = FeedFacts(tables, windows, warehouse.zone, with_failures=True)
        self.sources = list(self._facts.extents)
        self._unwritten = {
            name for name in warehouse.fact_names if FACTS[name].source in self.sources
        }
        self._written: dict[str, DataFrame] = {}

    def write(self, facts: Sequence[str]) -> None:
        """Write this load's rows for the given facts, and quarantine the rejected feed rows from their sources."""
        facts_to_write = [FACTS[name] for name in facts if name in self._unwritten]
        tasks = [partial(self._write_fact, fact.name) for fact in facts_to_write]
        tasks += [
            partial(self._set_aside, source)
            for source in {fact.source for fact in facts_to_write}
        ]
        with layout.write_settings(self._warehouse.spark):
            run_in_parallel(self._warehouse.spark, tasks)

    def _write_fact(self, name: str) -> None:
        rows = constraints.enforce_constraints(self._facts.arranged(name), FACTS[name])
        layout.write(rows, self._warehouse.load_folder(name, self.id))
        self._written[name] = self._warehouse.read_loads(name, [self.id])
        self._unwritten.remove(name)

    def _set_aside(self, source: str) -> None:
        if (rejected_rows := self._facts.rejected(source)) is not None:
            rejected_rows.write.parquet(
                self._warehouse.load_folder(f"rejected/{source}", self.id)
            )

    def commit(self, now: datetime) -> None:
        """Mark successful windows as loaded at `now` under this load's ID, and record the failure reason for the rest.

        Row counts are computed from the written files and stored in the ledger, so reports avoid a full table scan.
        """
        if self._unwritten:
            raise RuntimeError(
                f"cannot commit before these facts are written: {sorted(self._unwritten)}"
            )
        self._warehouse.ledger.require_current(self._ledger_version)
        updated_entries = self._with_outcomes(now) if self._written else self._entries
        self._warehouse.ledger.replace(
            updated_entries.selectExpr(
                *ledger.LEDGER_COLUMNS, "arrival", *_LOAD_STATE_COLUMNS
            )
        )

    def _with_outcomes(self, now: datetime) -> DataFrame:
        by_window = inventory.count_rows_per_window(self._written).groupBy(
            *ledger.WINDOW_KEY
        )
        counts = by_window.agg(
            *named_aggregates(written="collect_list(struct(fact, row_count))")
        )
        outcomes = self._facts.windows.join(counts, ledger.WINDOW_KEY, "left")
        outcomes = outcomes.selectExpr("download_id", "true AS attempted", "written")
        if fallible_sources := [
            source for source in self.sources if source in FALLIBLE_SOURCES
        ]:
            failures = self._facts.failures(*fallible_sources)
            outcomes = outcomes.join(
                failures.select("download_id", "reason"), "download_id", "left"
            )
        else:
            outcomes = outcomes.selectExpr("*", "string(NULL) AS reason")
        is_loaded = "attempted AND reason IS NULL"
        replaced_loads_expr = (
            "array_compact(concat(coalesce(replaced_loads, array()), array(load_id)))"
        )
        return with_columns(
            self._entries.join(outcomes, "download_id", "left"),
            loaded_at=f"if({is_loaded}, {literal(now)}, loaded_at)",
            failure="if(attempted, reason, failure)",
            load_id=f"if({is_loaded}, '{self.id}', load_id)",
            row_counts=f"if({is_loaded}, written, row_counts)",
            replaced_loads=f"if({is_loaded}, {replaced_loads_expr}, replaced_loads)",
        )


class StoredFacts(Facts):
    """A snapshot of the fact tables at one ledger version."""

    def __init__(self, warehouse: Warehouse, windows: DataFrame):
        super().__init__(windows, warehouse.zone)
        self._warehouse = warehouse

    @locked_cached_property
    def regions(self) -> DataFrame:
        return self._warehouse.dimensions["dim_region"].read()

    @locked_cached_property
    def row_counts(self) -> DataFrame:
        return self.windows.selectExpr(*ledger.WINDOW_KEY, "inline(row_counts)")

    @locked_cached_property
    def _region_readings(self) -> int:
        """The total number of regional intensity and price rows, which is the input size of the largest join."""
        counts = self.row_counts.filter("fact IN ('regional_intensity', 'prices')")
        return counts.agg(F.sum("row_count")).first()[0] or 0

    def reading(self) -> AbstractContextManager[None]:
        return layout.reading(
            self._warehouse.spark, ceil(self._region_readings / READINGS_PER_TASK)
        )

    @locked_cached_property
    def loads(self) -> dict[str, dict[str, bool]]:
        """The loads that contain current rows, as `{source: {load_id: has_superseded_rows}}`."""
        current_loads = self.windows.selectExpr(
            "source", "load_id", "true AS is_current"
        )
        replaced_loads = self.windows.selectExpr(
            "source", "explode(replaced_loads) AS load_id", "false AS is_current"
        )
        by_load = union_all([current_loads, replaced_loads]).groupBy(
            "source", "load_id"
        )
        load_states = by_load.agg(
            *named_aggregates(
                is_used="bool_or(is_current)", is_mixed="bool_or(NOT is_current)"
            )
        )
        loads = {source: {} for source in SOURCES}
        for row in load_states.filter("is_used AND load_id IS NOT NULL").collect():
            loads[row.source][row.load_id] = row.is_mixed
        return loads

    def current_rows(self, name: str) -> DataFrame:
        """Return a fact's current rows, including the `window_year` partition column.

        Loads with no superseded rows are read directly; only the others are anti-joined to the replaced windows.
        """
        if name not in self._warehouse.fact_names:
            raise KeyError(name)
        source = FACTS[name].source
        read_loads = partial(self._warehouse.read_loads, name)
        rows = read_loads(
            [
                load_id
                for load_id, is_mixed in self.loads[source].items()
                if not is_mixed
            ]
        )
        if mixed_load_ids := [
            load_id for load_id, is_mixed in self.loads[source].items() if is_mixed
        ]:
            source_windows = ledger.filter_by_sources(self.windows, source)
            replaced_windows = source_windows.selectExpr(
                "grid_id", "window_start", "explode(replaced_loads) AS load"
            )
            rows = union_all(
                [
                    rows,
                    read_loads(mixed_load_ids).join(
                        broadcast_if_small(replaced_windows),
                        replaced_windows.columns,
                        "left_anti",
                    ),
                ]
            )
        return rows.drop("load")

    def _plan(self, name: str) -> DataFrame:
        if name == "pending":
            return ledger.filter_by_sources(self.windows, *SOURCES).filter(
                "loaded_at IS NULL"
            )
        return self.current_rows(name).drop("window_year")

    def only(self, windows: DataFrame) -> Facts:
        return _StoredWindowReader(self, windows)


class _StoredWindowReader(Facts):
    """Reads the stored facts for a subset of windows.

    Partitions are pruned to the windows' years, with each year's grid range and start date pushed down to the scan.
    For a grid whose history ends early, this reads only its final months rather than all the years since.
    """

    def __init__(self, stored_facts: StoredFacts, windows: DataFrame):
        super().__init__(materialise(windows, "windows"), stored_facts.zone)
        self._stored = stored_facts
        by_source_year = self.windows.groupBy(
            "source", year("window_start").alias("year")
        )
        grid_bounds = {"low": "min(grid_id)", "high": "max(grid_id)"}
        aggregates = named_aggregates(
            n_windows="count(*)", first_day="min(window_start)", **grid_bounds
        )
        self._years = by_source_year.agg(*aggregates).collect()

    @property
    def regions(self) -> DataFrame:
        return self._stored.regions

    def _plan(self, name: str) -> DataFrame:
        source = FACTS[name].source
        stored_rows = self._stored.current_rows(name)
        stats_by_grid_range = defaultdict(list)
        for stats in sorted(stats for stats in self._years if stats.source == source):
            stats_by_grid_range[stats.low, stats.high].append(stats)
        scans = [
            stored_rows.filter(
                col("window_year").isin([stats.year for stats in yearly_stats])
            )
            .filter(col("grid_id").between(*grid_range))
            .filter(col("window_start") >= yearly_stats[0].first_day)
            for grid_range, yearly_stats in stats_by_grid_range.items()
        ]
        n_windows = sum(
            stats.n_windows
            for yearly_stats in stats_by_grid_range.values()
            for stats in yearly_stats
        )
        selected_windows = broadcast_if_small(
            ledger.filter_by_sources(self.windows, source), rows=n_windows
        )
        rows = union_all(scans or [stored_rows.limit(0)]).drop("window_year")
        return rows.join(selected_windows, ["grid_id", "window_start"], "left_semi")

    def only(self, windows: DataFrame) -> Facts:
        return self._stored.only(windows)
