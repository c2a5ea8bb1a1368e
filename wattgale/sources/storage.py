"""Storage on the cluster's file system: scratch space and versioned snapshot tables."""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

# Writer options that skip the _SUCCESS file, for folders whose completion is tracked elsewhere.
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_COMMIT_MARKER = "_SEALED"
_VERSION_DIR_PREFIX = "version="

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Return the sorted names in a folder that start with `prefix`, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, for code that does not know the session's default file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI. Raise if it already exists and is not empty."""
    if children(spark, path):
        raise FileExistsError(f"{path} is not empty")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a subfolder of its warehouse.

    On a cluster, a warehouse on the local file system is rejected because each executor would write to its own disk.
    """
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    warehouse_dir = qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse_dir.startswith("file:") and not re.fullmatch(
        r"local(\[.*\])?", spark.sparkContext.master
    ):
        raise RuntimeError(
            "on a cluster, set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir}/_scratch"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder shared by all executors. It is deleted when its `scratch_scope` or the session ends."""
    folder = f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. They must not be read afterwards."""
    token = _scoped_folders.set(created_folders := [])
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, hadoop_path = _resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def _written(
    df: DataFrame, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    df.write.options(**_NO_SUCCESS_FILE_OPTIONS, **(options or {})).parquet(
        f"{folder}/rows"
    )
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def materialise(
    df: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `df` to scratch space with the given Parquet writer `options`, and read it back.

    The result is computed once, survives executor loss, and is cheap to size before a broadcast.
    """
    return _written(df, scratch_folder(df.sparkSession, label), options)


def materialise_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialise the result of `compute` and delete its intermediate scratch folders."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return _written(compute(), outer_context.run(scratch_folder, spark, label))


class VersionedFolder:
    """Numbered, write-once version folders. The latest committed version is current.

    Readers see the previous version until the next one is committed, even if the writer fails partway through.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def current(self) -> str | None:
        """Return the folder of the latest committed version, or None if there is none."""
        folders = (
            f"{self.path}/{name}"
            for name in reversed(children(self.spark, self.path, _VERSION_DIR_PREFIX))
        )
        return next(
            (
                folder
                for folder in folders
                if exists(self.spark, f"{folder}/{_COMMIT_MARKER}")
            ),
            None,
        )

    def sealed(self) -> dict[int, str]:
        """Return the folders of all committed versions, keyed by version number."""
        fs, marker_glob = _resolve_hadoop_path(
            self.spark, f"{self.path}/{_VERSION_DIR_PREFIX}*/{_COMMIT_MARKER}"
        )
        names = (
            marker.getPath().getParent().getName()
            for marker in fs.globStatus(marker_glob)
        )
        return {self.number(name): f"{self.path}/{name}" for name in sorted(names)}

    @staticmethod
    def number(folder: str) -> int:
        """Parse the version number from a version folder's name or path."""
        return int(folder.rpartition(_VERSION_DIR_PREFIX)[2])

    def require_current(self, folder: str | None) -> None:
        """Raise if `folder` is no longer the current version, since any work based on it is then stale."""
        if self.current() != folder:
            raise RuntimeError(
                f"{self.path} was changed by another job; run this one again"
            )

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it if the block exits without an error."""
        names = children(self.spark, self.path, _VERSION_DIR_PREFIX)
        version = self.number(names[-1]) + 1 if names else 1
        folder = f"{self.path}/{_VERSION_DIR_PREFIX}{version:010}"
        yield folder
        fs, marker_path = _resolve_hadoop_path(self.spark, f"{folder}/{_COMMIT_MARKER}")
        fs.create(marker_path, False).close()

    def outdated(self) -> list[str]:
        """Return the version folders older than the current one, which a retention job may delete."""
        current = self.current() or ""
        folders = (
            f"{self.path}/{name}"
            for name in children(self.spark, self.path, _VERSION_DIR_PREFIX)
        )
        return [folder for folder in folders if folder < current]


class SnapshotTable(VersionedFolder):
    """A Parquet table stored as full snapshots. The next snapshot may be derived from the current one."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = schema

    def read(self) -> DataFrame:
        """Read the current snapshot. Raise if the table was never written, so it is not mistaken for an empty one."""
        if not (folder := self.current()):
            raise FileNotFoundError(f"the table {self.path} has never been written")
        return self.spark.read.schema(self.schema).parquet(folder)

    def read_or_empty(self) -> DataFrame:
        """Return the current snapshot or an empty DataFrame, for jobs that also write the table's first version."""
        return (
            self.read() if self.current() else create_empty_df(self.spark, self.schema)
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by committing `df` as a new snapshot."""
        with self.next_version() as folder:
            df.write.options(**_NO_SUCCESS_FILE_OPTIONS).parquet(folder)
