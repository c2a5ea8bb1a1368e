"""Utilities for creating a Spark session and running independent jobs concurrently within it."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cached_property
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_OPEN_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "64")

# These settings only affect performance; results do not depend on them.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": "512k",
    MAX_OPEN_WRITERS_CONF[0]: MAX_OPEN_WRITERS_CONF[1],
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
}

_previous_conf_values: dict[tuple[SparkSession, str], list[str | None]] = {}
_settings_lock = Lock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("wattgale").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings within a `with` block.

    Overrides apply to all threads using the session. If blocks overlap, a setting is restored when the last one exits.
    """
    try:
        with _settings_lock:
            for key in settings:
                _previous_conf_values.setdefault((spark, key), []).append(
                    spark.conf.get(key, None)
                )
            for key, value in settings.items():
                spark.conf.set(key, value)
        yield
    finally:
        with _settings_lock:
            for key in settings:
                if (value := _previous_conf_values[spark, key].pop()) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
                if not _previous_conf_values[spark, key]:
                    del _previous_conf_values[spark, key]


def run_in_parallel[T](
    spark: SparkSession, tasks: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently, so that one job's stragglers do not leave the cluster idle.

    Return the results in submission order. If a job fails, the others still finish before its error is raised.
    """
    tasks = list(tasks)
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property: the first caller computes the value while concurrent callers block."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
