"""Rebuild a lost warehouse from the archive, so that only unrecoverable windows need to be downloaded again.

Settled windows are never revised, so a settled window's final file is equivalent to a fresh download. This does not
apply to provisional files or to superseded copies of a file.
"""

from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from wattgale.domain import SOURCES
from wattgale.functions.columns import named_aggregates, literal, is_in, with_columns
from wattgale.operators import freshness, ledger
from wattgale.plans.imports import ArchiveImporter, RawFiles
from wattgale.plans.warehouse import Warehouse
from wattgale.sources.archive import UNSETTLED_FOLDER
from wattgale.sources.storage import SnapshotTable, scratch_scope
from wattgale.sources.tables import Tables

_STATES_SCHEMA = "grid_id BIGINT, source STRING, window_start DATE, window_end DATE, state STRING, file_id BIGINT"


def _is_settled_window(today: date) -> str:
    is_windowed_source = is_in(
        "source", (source.name for source in SOURCES.values() if source.step)
    )
    return f"({is_windowed_source} AND window_end < {literal(today - freshness.SETTLING_TIME)})"


def final_files(
    placed: DataFrame, today: date, sources: Collection[str] = SOURCES
) -> DataFrame:
    """Return the `file_id` of the latest non-provisional file for each settled window in `sources`."""
    settled_files = placed.filter(
        f"{_is_settled_window(today)} AND NOT startswith(path, '{UNSETTLED_FOLDER}/')"
    )
    aggregates = named_aggregates(file_id="max(struct(modified_at, file_id)).file_id")
    return (
        settled_files.filter(settled_files["source"].isin(*sources))
        .groupBy(*ledger.WINDOW_KEY)
        .agg(*aggregates)
    )


class WarehouseRebuilder:
    """Restores `warehouse` from the input tables imported by `job`. Each run resumes from previously stored progress.

    `states` lists every expected window with its final file and state: `unsettled`, `missing` (no final file), `broken`
    (file quarantined or failed to load), `ignored` (source not yet selected) or `restored`. `to_fetch` lists the
    windows that have not been restored.
    """

    def __init__(self, job: ArchiveImporter, warehouse: Warehouse, regions: DataFrame):
        self._job = job
        self._warehouse = warehouse
        self._regions = regions
        self.states = SnapshotTable(
            job.spark, f"{warehouse.root}/rebuild/states", _STATES_SCHEMA
        )
        self.to_fetch = SnapshotTable(
            job.spark, f"{warehouse.root}/rebuild/to_fetch", _STATES_SCHEMA
        )

    def run(
        self, files: RawFiles, now: datetime, sources: Collection[str] = SOURCES
    ) -> None:
        """Import the final files for `sources`, set up and load the warehouse, and write `states` and `to_fetch`.

        Remaining files can be imported in a later run.
        """
        if unknown_sources := set(sources) - SOURCES.keys():
            raise ValueError(f"there are no such sources: {sorted(unknown_sources)}")
        spark = self._job.spark
        self._job.add(
            files,
            now.date(),
            only=partial(final_files, today=now.date(), sources=sources),
        )
        with scratch_scope(spark):
            tables = Tables(spark, self._job.folder, {"grid_regions": self._regions})
            self._warehouse.set_up(tables)
            self._warehouse.log_and_load(tables, now)
        self.states.replace(self._window_states(now.date()))
        self.to_fetch.replace(self.states.read().filter("state <> 'restored'"))

    def _window_states(self, today: date) -> DataFrame:
        known_files = self._job.files()
        file_statuses = final_files(known_files, today).join(
            known_files.select("file_id", "status"), "file_id"
        )
        load_times = self._warehouse.ledger.read().selectExpr(
            "download_id AS file_id", "loaded_at"
        )
        outcomes = file_statuses.join(load_times, "file_id", "left")
        windows = freshness.build_expected_windows(known_files, today).join(
            outcomes, ledger.WINDOW_KEY, "left"
        )
        state_expr = f"""CASE WHEN NOT {_is_settled_window(today)} THEN 'unsettled' WHEN file_id IS NULL THEN 'missing'
                         WHEN status = 'ignored' THEN 'ignored' WHEN loaded_at IS NULL THEN 'broken'
                         ELSE 'restored' END"""
        return with_columns(windows, state=state_expr).select(
            *ledger.WINDOW_KEY, "window_end", "state", "file_id"
        )
