"""Analytical data marts built from a set of fact tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattgale.domain import CLEAN_FUELS, TARGET, Target
from wattgale.operators import capacity, inventory, progress, regional
from wattgale.operators.joins import row_count
from wattgale.plans.facts import Facts
from wattgale.session import run_in_parallel, locked_cached_property
from wattgale.sources.storage import materialise


class Marts:
    """Exposes each mart as a lazily computed, cached property.

    The per-grid time bounds joined to the facts are always materialised first, so their size is known and they can be
    broadcast when small. With `reuse`, marts that feed several others are also materialised, which avoids
    recomputation when more than one downstream mart is read.
    """

    def __init__(
        self,
        facts: Facts,
        target: Target = TARGET,
        clean_fuels: Sequence[str] = CLEAN_FUELS,
        reuse: bool = False,
    ):
        self.facts = facts
        self.target = target
        self.clean_fuels = clean_fuels
        self._reuse = reuse

    def _reusable(self, mart: DataFrame, label: str) -> DataFrame:
        return materialise(mart, label) if self._reuse else mart

    @locked_cached_property
    def warehouse_summary(self) -> DataFrame:
        return inventory.warehouse_summary(
            self.facts.row_counts, self.facts.windows, self.latest_periods
        )

    @locked_cached_property
    def latest_periods(self) -> DataFrame:
        return materialise(
            progress.latest_periods(self.facts["generation"]), "latest-periods"
        )

    @locked_cached_property
    def annual_mix(self) -> DataFrame:
        annual_mix = progress.annual_mix(
            self.facts["generation"], self.latest_periods, self.clean_fuels
        )
        return self._reusable(annual_mix, "annual-mix")

    @locked_cached_property
    def target_pace(self) -> DataFrame:
        return progress.target_pace(self.annual_mix, self.latest_periods, self.target)

    @locked_cached_property
    def capacity_gw(self) -> DataFrame:
        return capacity.capacity_gw(self.facts["capacity"])

    @locked_cached_property
    def reporting_periods(self) -> DataFrame:
        periods = regional.reporting_periods(
            self.facts["regional_intensity"], self.facts.zone
        )
        return materialise(periods, "reporting-periods")

    @locked_cached_property
    def recent_facts(self) -> Facts:
        """Facts for the windows overlapping each grid's last 12 months, to avoid parsing or shuffling older data."""
        return self.facts.only(
            regional.filter_recent_windows(self.facts.windows, self.reporting_periods)
        )

    @locked_cached_property
    def region_intensity_rank(self) -> DataFrame:
        facts = self.facts
        return regional.region_intensity_rank(
            facts["regional_intensity"], self.reporting_periods, facts.regions
        )

    def _summary(self, facts: Facts, periods: DataFrame) -> DataFrame:
        tasks = [
            lambda: regional.region_intensity_rank(
                facts["regional_intensity"], periods, facts.regions
            ),
            lambda: facts.daily_shares,
        ]
        intensity_ranks, daily_shares = run_in_parallel(periods.sparkSession, tasks)
        return regional.region_summary(
            intensity_ranks, daily_shares, periods, facts.regions, self.clean_fuels
        )

    @locked_cached_property
    def region_summary(self) -> DataFrame:
        return self._summary(self.facts, self.reporting_periods)

    @locked_cached_property
    def recent_region_summary(self) -> DataFrame:
        """The `region_summary` rows for the last 12 months (L12M)."""
        return self._summary(
            self.recent_facts, self.reporting_periods.filter("period = 'L12M'")
        )

    @locked_cached_property
    def area_prices(self) -> DataFrame:
        return regional.area_prices(
            self.recent_facts["prices"], self.reporting_periods, self.facts.regions
        )

    @locked_cached_property
    def region_half_hour(self) -> DataFrame:
        tasks = [
            lambda: self.recent_facts.regional_shares,
            lambda: self.recent_facts["prices"],
            lambda: self.recent_facts["weather"],
            lambda: [row_count(self.facts.regions), row_count(self.reporting_periods)],
        ]
        *inputs, _ = run_in_parallel(self.facts.windows.sparkSession, tasks)
        half_hours = regional.region_half_hour(
            *inputs, self.reporting_periods, self.facts.regions, self.clean_fuels
        )
        return self._reusable(half_hours, "region-half-hour")

    @locked_cached_property
    def region_profile(self) -> DataFrame:
        return regional.region_profile(self.region_half_hour)

    @locked_cached_property
    def wind_bands(self) -> DataFrame:
        return regional.wind_bands(self.region_half_hour)
