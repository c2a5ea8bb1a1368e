"""The star schema interface used by the marts and checks, and an implementation that derives it from the feeds."""

from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, nullcontext
from functools import partial
from math import ceil
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr

from wattgale.domain import FACTS, LOCAL_TIMEZONE, SOURCES
from wattgale.functions.columns import named_aggregates, union_all, with_columns
from wattgale.operators import capacity, conform, inventory, ledger, regional
from wattgale.operators.joins import broadcast_if_small
from wattgale.plans import layout
from wattgale.session import run_in_parallel, locked_cached_property
from wattgale.sources.documents import DOCUMENT_SOURCES, parsed
from wattgale.sources.storage import create_empty_df, materialise
from wattgale.sources.tables import FEED_TABLES, SCHEMAS, Tables

# The sources whose downloads can fail to load.
FALLIBLE_SOURCES = (*DOCUMENT_SOURCES, "prices")

# A task can deduplicate and sort this many readings in a few hundred MB. Below the minimum, task overhead dominates.
READINGS_PER_TASK = 500_000
_MIN_READINGS = 50_000


class Facts(Mapping[str, DataFrame]):
    """A mapping of the eight fact tables by name, plus "pending" for the windows that are not loaded."""

    def __init__(self, windows: DataFrame, timezone: str):
        self.windows = windows
        self.zone = timezone
        self._made: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._once(name, partial(self._plan, name))

    def __iter__(self) -> Iterator[str]:
        return iter([*FACTS, "pending"])

    def __len__(self) -> int:
        return len(FACTS) + 1

    def _once(self, key: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(key, Lock()):
            if key not in self._made:
                self._made[key] = build_df()
            return self._made[key]

    def prepared(self, names: Iterable[str] | None = None) -> "Facts":
        """Run the small jobs needed to plan the named tables (all by default) in parallel, and return self."""
        run_in_parallel(
            self.windows.sparkSession,
            (partial(self.__getitem__, name) for name in names or self),
        )
        return self

    def reading(self) -> AbstractContextManager[None]:
        """Return a context in which jobs over these facts scale their task count, not task size, with data volume."""
        return nullcontext()

    @property
    def grids(self) -> DataFrame:
        """One row per grid that has a window."""
        return self.windows.select("grid_id").distinct()

    @property
    @abstractmethod
    def regions(self) -> DataFrame:
        """The region dimension."""

    @abstractmethod
    def _plan(self, name: str) -> DataFrame:
        """Build the DataFrame for the named table, or raise KeyError if the name is unknown."""

    @abstractmethod
    def only(self, windows: DataFrame) -> "Facts":
        """Return the facts restricted to the given windows."""

    @locked_cached_property
    def regional_shares(self) -> DataFrame:
        """The regional mix pivoted to one column per fuel."""
        # The timestamp is never null, but if Spark inferred this filter for only some marts, they could not share a scan.
        return conform.pivot_mix_shares(
            self["regional_mix"].filter("period_start_utc IS NOT NULL")
        )

    @locked_cached_property
    def daily_shares(self) -> DataFrame:
        """The regional mix aggregated by day."""
        return regional.compute_daily_shares_from_mix(self["regional_mix"])

    @locked_cached_property
    def row_counts(self) -> DataFrame:
        """Row counts per window and fact table, as returned by `inventory.count_rows_per_window`."""
        return inventory.count_rows_per_window(self.prepared(FACTS))


def _source_extent_aggregates(windows: DataFrame) -> list[Column]:
    """Build aggregates for each source's window count, first day, download id range and arrival batches."""
    arrival_expr = "arrival" if "arrival" in windows.columns else "int(NULL)"

    def build_extent_expr(source: str) -> str:
        if_source = f"if(source = '{source}', {{}}, NULL)".format
        return f"""struct(count({if_source("1")}) AS n_windows, min({if_source("window_start")}) AS first_day,
                          array(min({if_source("download_id")}), max({if_source("download_id")})) AS ids,
                          flatten(collect_set({if_source(f"array({arrival_expr})")})) AS arrivals)"""

    return named_aggregates(**{source: build_extent_expr(source) for source in SOURCES})


class FeedFacts(Facts):
    """Facts for the downloads in `windows`, recomputed from the input tables on every read.

    The windows are materialised up front, and their `extents` are observed in the same pass. Parsed documents are
    materialised only when read twice: for capacity, when `with_failures` is set, or when all tables are `prepared`.
    """

    def __init__(
        self,
        tables: Tables,
        windows: DataFrame,
        timezone: str = LOCAL_TIMEZONE,
        with_failures: bool = False,
    ):
        observation = Observation()
        super().__init__(
            materialise(
                windows.observe(observation, *_source_extent_aggregates(windows)),
                "windows",
            ),
            timezone,
        )
        self.tables = tables
        self._with_failures = with_failures
        self.extents: dict[str, Row] = {
            source: extent
            for source, extent in observation.get.items()
            if extent.n_windows
        }

    @classmethod
    def of_latest(cls, tables: Tables, timezone: str = LOCAL_TIMEZONE) -> "FeedFacts":
        """Create the facts from the latest download of each window."""
        return cls(tables, ledger.get_latest_downloads(tables["downloads"]), timezone)

    @locked_cached_property
    def regions(self) -> DataFrame:
        return self.tables["grid_regions"]

    def prepared(self, names: Iterable[str] | None = None) -> Facts:
        self._with_failures |= names is None
        return super().prepared(names)

    def _scan(self, table: str, source: str) -> DataFrame:
        """Scan an input table for a source's candidate rows, pruning by its arrival batches and download id range."""
        if not (extent := self.extents.get(source)):
            return create_empty_df(self.tables.spark, SCHEMAS[table])
        return self.tables.of_arrivals(extent.arrivals)[table].filter(
            col("download_id").between(*extent.ids)
        )

    def _n_windows(self, source: str) -> int:
        return self.extents[source].n_windows if source in self.extents else 0

    def _current(
        self, join_fn: Callable[..., DataFrame], table: str, source: str
    ) -> DataFrame:
        return join_fn(
            self._scan(table, source),
            self.windows,
            source,
            n_windows=self._n_windows(source),
        )

    def records(self, source: str) -> DataFrame:
        """Return the feed rows for a source's downloads."""
        return self._current(ledger.current_records, FEED_TABLES[source], source)

    def _yearly_records(self, source: str) -> DataFrame:
        """Return `records` with a run_year column."""
        windows = ledger.with_run_year(self.windows)
        n_windows = self._n_windows(source)
        return ledger.current_records(
            self._scan(FEED_TABLES[source], source),
            windows,
            source,
            ["run_year"],
            n_windows,
        )

    def _tasks(self, readings: int) -> int:
        """Return the task count for a number of readings. Spark would use their compressed size, a poor estimate."""
        parallelism = min(
            self.tables.spark.sparkContext.defaultParallelism, readings // _MIN_READINGS
        )
        return max(1, parallelism, ceil(readings / READINGS_PER_TASK))

    @locked_cached_property
    def _regional_tasks(self) -> int:
        return self._tasks(self.records("regional").count())

    def parse_documents(self, source: str) -> DataFrame:
        """Parse a source's downloads into a typed `document`, with a failure `reason` for any that cannot be loaded."""
        downloads = self._current(ledger.current_documents, "downloads", source)
        return conform.with_failure_reason(parsed(downloads, source), source)

    def documents(self, source: str) -> DataFrame:
        """Materialise `parse_documents` once, so that the facts and the failures share a single parse."""
        return self._once(
            f"{source} documents",
            lambda: materialise(self.parse_documents(source), "documents"),
        )

    def _fact_documents(self, source: str) -> DataFrame:
        is_shared = self._with_failures or f"{source} documents" in self._made
        return self.documents(source) if is_shared else self.parse_documents(source)

    def _yearly_documents(self, source: str, readings: str) -> tuple[DataFrame, int]:
        """Return `documents` with run_year, and their task count. `readings` is SQL for a document's reading count."""
        documents = self.documents(source)
        join_keys = ["grid_id", "window_start"]
        run_years = ledger.with_run_year(
            ledger.filter_by_sources(self.windows, source)
        ).select(*join_keys, "run_year")
        (n_readings,) = documents.agg(F.sum(expr(readings))).first()
        yearly_documents = documents.join(
            broadcast_if_small(run_years, rows=self._n_windows(source)),
            join_keys,
            "left",
        )
        return yearly_documents, self._tasks(n_readings or 0)

    def failures(self, *sources: str) -> DataFrame:
        """Return the windows that cannot be loaded, with their `reason`, for a subset of FALLIBLE_SOURCES."""

        def get_failure_reasons(source: str) -> DataFrame:
            df = (
                self._unversioned_prices
                if source == "prices"
                else self.documents(source)
            )
            return df.select(*ledger.WINDOW_KEY, "download_id", "reason")

        reason_dfs = run_in_parallel(
            self.tables.spark,
            (partial(get_failure_reasons, source) for source in sources),
        )
        return union_all(reason_dfs).filter("reason IS NOT NULL")

    @locked_cached_property
    def _unversioned_prices(self) -> DataFrame:
        """Price windows with a record missing its product or dates. File statistics usually prune this scan."""
        unversioned = self._scan(FEED_TABLES["prices"], "prices").filter(
            conform.IS_MISSING_VERSION
        )
        windows = with_columns(
            ledger.filter_by_sources(self.windows, "prices"), reason="'no version'"
        )
        return (
            windows.limit(0)
            if unversioned.isEmpty()
            else windows.join(unversioned, "download_id", "left_semi")
        )

    def _prices(self, records: DataFrame, n_tasks: int | None = None) -> DataFrame:
        versioned = records.join(self._unversioned_prices, "download_id", "left_anti")
        return conform.build_prices(versioned, self.regions, self.zone, n_tasks)

    def _accepted(self, records: DataFrame) -> DataFrame:
        # Valid timestamps sort lexicographically, so this filter can be pushed down to the scan of the largest feed.
        if extent := self.extents.get("regional"):
            records = records.filter(col("period_from") >= str(extent.first_day))
        return conform.filter_valid_regional(records, self.zone)

    @locked_cached_property
    def _accepted_regional(self) -> DataFrame:
        return self._accepted(self.records("regional"))

    @locked_cached_property
    def _yearly_regional(self) -> DataFrame:
        return self._accepted(self._yearly_records("regional"))

    @locked_cached_property
    def regional_shares(self) -> DataFrame:
        return conform.regional_shares(self._accepted_regional)

    @locked_cached_property
    def daily_shares(self) -> DataFrame:
        return regional.daily_shares(self.regional_shares)

    def _plan(self, name: str) -> DataFrame:
        match name:
            case "national_intensity":
                return conform.national_intensity(
                    self._fact_documents("national"), self.zone
                )
            case "national_mix":
                return conform.national_mix(
                    self._fact_documents("generation"), self.zone
                )
            case "regional_intensity":
                return conform.regional_intensity(self._accepted_regional)
            case "regional_mix":
                return conform.regional_mix(self.regional_shares)
            case "weather":
                return conform.build_weather(self.records("weather"))
            case "prices":
                return self._prices(self.records("prices"))
            case "generation":
                return conform.build_generation(self.records("megawatts"), self.zone)
            case "capacity":
                return capacity.build_capacity_fact(
                    self.documents("capacity").filter("reason IS NULL")
                )
            case "pending":
                return self.failures(*FALLIBLE_SOURCES)
        raise KeyError(name)

    def arranged(self, name: str) -> DataFrame:
        """Prepare a fact for `layout.write`. It is shuffled, and sorted if possible, before exploding to narrow rows."""
        match name:
            case "national_intensity":
                documents, n_tasks = self._yearly_documents(
                    "national", "array_size(document.data)"
                )
                return layout.sort_for_write(
                    conform.national_intensity(documents, self.zone, n_tasks)
                )
            case "national_mix":
                count_expr = "aggregate(document.data, 0L, (n, entry) -> n + coalesce(array_size(entry.generationmix), 0))"
                documents, n_tasks = self._yearly_documents("generation", count_expr)
                return layout.sort_for_write(
                    conform.national_mix(documents, self.zone, n_tasks)
                )
            case "regional_intensity":
                return layout.sort_for_write(
                    conform.regional_intensity(
                        self._yearly_regional, self._regional_tasks
                    )
                )
            case "regional_mix":
                shares = conform.regional_shares(
                    self._yearly_regional, self._regional_tasks
                )
                return conform.regional_mix(layout.sort_for_write(shares))
            case "weather":
                return layout.sort_for_write(
                    conform.build_weather(
                        layout.partition_by_year_and_grid(self.records("weather"))
                    )
                )
            case "prices":
                (n_rates,) = (
                    self.records("prices").agg(F.sum(array_size("rates.p"))).first()
                )
                return layout.sort_for_write(
                    self._prices(
                        self._yearly_records("prices"), self._tasks(n_rates or 0)
                    )
                )
            case "generation":
                return conform.build_generation(
                    self.records("megawatts"), self.zone, layout.arranged
                )
        return layout.arranged(self[name])

    def rejected(self, source: str) -> DataFrame | None:
        """Return a source's feed rows that fail validation, or None if it has no rejection rules."""
        match source:
            case "weather":
                return conform.get_rejected_weather(self.records(source))
            case "prices":
                return conform.get_rejected_prices(self.records(source), self.regions)
        return None

    def only(self, windows: DataFrame) -> "FeedFacts":
        return FeedFacts(
            self.tables.replacing(grid_regions=self.regions), windows, self.zone
        )
