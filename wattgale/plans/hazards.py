"""Loss model inputs, either derived from the raw tables or read from a previously written store."""

from functools import partial

from pyspark.sql import DataFrame

from wattgale.functions.columns import named_aggregates, union_all
from wattgale.operators import spatial, storms
from wattgale.session import run_in_parallel, locked_cached_property
from wattgale.sources.storage import SnapshotTable, VersionedFolder, materialise
from wattgale.sources.tables import SCHEMAS, Tables

_GUSTS_SCHEMA = "region_id BIGINT, site_id BIGINT, day DATE, gust_ms DOUBLE"
_AREAS_SCHEMA = "code STRING, lat DOUBLE, lon DOUBLE, easting DOUBLE, northing DOUBLE, region_id BIGINT, is_inside BOOLEAN"
_PORTFOLIO_SCHEMA = "region_id BIGINT, region_name STRING, properties BIGINT"


class Hazards:
    """Gusts, flood areas with their regions, warnings, portfolio and observed events, derived from the input tables."""

    def __init__(self, tables: Tables):
        self.tables = tables
        self.spark = tables.spark

    @locked_cached_property
    def gusts(self) -> DataFrame:
        return storms.parse_gust_readings(self.tables["gust_feed"])

    @locked_cached_property
    def rings(self) -> DataFrame:
        return spatial.extract_boundary_rings(
            self.tables["boundaries"], self.tables["grid_regions"]
        )

    def place_areas(self) -> DataFrame:
        """Spatially join flood areas to regions. Use instead of `areas` when the result is read only once."""
        return spatial.assign_regions(self.tables["flood_areas"], self.rings)

    @locked_cached_property
    def areas(self) -> DataFrame:
        return materialise(self.place_areas(), "flood-areas")

    @locked_cached_property
    def warnings(self) -> DataFrame:
        return self.tables["flood_warnings"]

    @locked_cached_property
    def portfolio(self) -> DataFrame:
        insured_regions = self.tables["grid_regions"].filter("properties IS NOT NULL")
        return insured_regions.select(
            "region_id", "region_name", "properties", "flood_coverage"
        )

    @locked_cached_property
    def events(self) -> DataFrame:
        return self.tables["loss_events"]


class HazardStore(Hazards):
    """Hazards persisted under `root`, so that model reruns skip the gust flattening and the spatial join.

    Observed events and each region's flood coverage are not stored; they still come from the input tables.
    """

    def __init__(self, tables: Tables, root: str):
        super().__init__(tables)
        self._gusts = SnapshotTable(self.spark, f"{root}/gusts", _GUSTS_SCHEMA)
        self._areas = SnapshotTable(self.spark, f"{root}/areas", _AREAS_SCHEMA)
        self._warnings = SnapshotTable(
            self.spark, f"{root}/warnings", SCHEMAS["flood_warnings"]
        )
        self._portfolio = VersionedFolder(self.spark, f"{root}/portfolio")
        self.rejected_gusts = SnapshotTable(
            self.spark, f"{root}/rejected_gusts", SCHEMAS["gust_feed"]
        )

    def ingest_gusts(self) -> None:
        """Overwrite the stored gusts, and quarantine feed rows with mismatched arrays."""
        feed = self.tables["gust_feed"]
        write_tasks = [
            partial(self._gusts.replace, storms.parse_gust_readings(feed)),
            partial(self.rejected_gusts.replace, storms.rejected_gusts(feed)),
        ]
        run_in_parallel(self.spark, write_tasks)

    def ingest(self) -> None:
        """Overwrite all four datasets with data derived from the input tables."""
        raw_hazards = Hazards(self.tables)

        def write_portfolio() -> None:
            with self._portfolio.next_version() as folder:
                writer = raw_hazards.portfolio.drop("flood_coverage").write
                writer.csv(
                    folder,
                    header=True,
                    ignoreLeadingWhiteSpace=False,
                    ignoreTrailingWhiteSpace=False,
                )

        write_tasks = [
            self.ingest_gusts,
            lambda: self._areas.replace(raw_hazards.place_areas()),
            lambda: self._warnings.replace(raw_hazards.warnings),
            write_portfolio,
        ]
        run_in_parallel(self.spark, write_tasks)

    @property
    def gusts(self) -> DataFrame:
        return self._gusts.read()

    @property
    def areas(self) -> DataFrame:
        return self._areas.read()

    @property
    def warnings(self) -> DataFrame:
        return self._warnings.read()

    @property
    def portfolio(self) -> DataFrame:
        if not (folder := self._portfolio.current()):
            raise FileNotFoundError(
                f"no portfolio has been ingested into {self._portfolio.path}"
            )
        exposure = self.spark.read.csv(
            folder, _PORTFOLIO_SCHEMA, header=True, multiLine=True, mode="FAILFAST"
        )
        return exposure.join(
            self.tables["grid_regions"].select("region_id", "flood_coverage"),
            "region_id",
            "left",
        )

    def contents(self) -> DataFrame:
        """Return one row per stored dataset with its row count, distinct region count and date range."""
        region_aggs = {"regions": "count(DISTINCT region_id)"}
        date_aggs = {"first_day": "min(day)", "last_day": "max(day)"}
        datasets = {
            "gusts": (self.gusts, region_aggs | date_aggs),
            "areas": (self.areas, region_aggs),
            "warnings": (self.warnings.selectExpr("date(issued) AS day"), date_aggs),
            "portfolio": (self.portfolio, region_aggs),
        }
        return union_all(
            df.agg(*named_aggregates(dataset=f"'{name}'", row_count="count(*)", **aggs))
            for name, (df, aggs) in datasets.items()
        )
