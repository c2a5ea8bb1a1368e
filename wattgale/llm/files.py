"""Read and write binary files on shared storage from within Spark tasks."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    if uri.startswith(("/", "file:")):
        return LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def memory_map_file(uri: str) -> pa.Buffer:
    """Return a file's contents. Local or mounted files are memory-mapped so all workers on a host share one copy."""
    file_system, path = _resolve_filesystem(uri)
    with (
        pa.memory_map(path)
        if isinstance(file_system, LocalFileSystem)
        else file_system.open_input_file(path)
    ) as file:
        return file.read_buffer()


def read_parquet_folder(uri: str) -> pa.Table | None:
    """Read a folder of Parquet files written by Spark. Return None if it is missing or has no Parquet files."""
    file_system, path = _resolve_filesystem(uri)
    files = file_system.get_file_info(FileSelector(path, allow_not_found=True))
    readers = [
        pq.ParquetFile(file.path, filesystem=file_system)
        for file in files
        if file.extension == "parquet"
    ]
    return (
        pa.concat_tables(reader.read(use_threads=False) for reader in readers)
        if readers
        else None
    )


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `name` on success.

    A failed task leaves no visible partial file, and a retried task fully overwrites its earlier output.
    """
    file_system, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")
