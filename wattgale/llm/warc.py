"""Write pages as WARC 1.1 archives with one gzip member per record, and read such archives in parallel.

Gzip has no index, so each read task scans its split for the gzip magic bytes and validates that a record starts there.
It then reads every record that starts inside the split, even if the record ends beyond it.
"""

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    sequence,
    sha2,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattgale.functions.columns import named_aggregates
from wattgale.llm.files import create_file, open_file
from wattgale.llm.tasks import iter_batch_slices
from wattgale.operators.joins import MAX_BROADCAST_ROWS
from wattgale.sources.storage import materialise, create_empty_folder

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 2**30
SPLIT_BYTES = 2**25

RECORD_SCHEMA = (
    "path STRING, offset BIGINT, length BIGINT, record_type STRING, url STRING, headers MAP<STRING, STRING>, "
    "http_headers MAP<STRING, STRING>, payload BINARY"
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_VERSION_LINE_BYTES = 16
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 2**20
_INFLATE_BYTES = 2**14
_BATCH_BYTES = 2**22
_MAX_HEADER_BYTES = 2**24

# A deflate stored block holds at most this many bytes, so an archive nested in a payload cannot look valid for longer.
_MAX_STORED_BLOCK_BYTES = 2**16


class CorruptArchiveError(ValueError):
    """Raised when no complete record is found at an expected record boundary."""


def _build_header_block(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _escape_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _record(page: dict, date: str) -> bytes:
    """Serialise a page as a response record, or as a revisit record with the same HTTP headers and no payload."""
    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _build_header_block("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["refers_to"], page["digest"]) if is_revisit else None
        ),
        "WARC-Refers-To-Target-URI": (
            _escape_uri(page["original_url"]) if is_revisit else None
        ),
        "WARC-Refers-To-Date": date if is_revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _build_header_block("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add `refers_to` and `original_url`, pointing each duplicate to the smallest page id with the same payload.

    Duplicates are detected from digests alone. If the revisits are few enough to broadcast, payloads are not shuffled.
    Otherwise the page id in the join key spreads each duplicate group across partitions, which avoids skew.
    """
    eligible = pages.where(
        (col("payload_bytes") >= min_bytes) & col("page_id").isNotNull()
    )
    keys = materialise(
        eligible.groupBy("page_id", "digest").agg(F.min("url").alias("url")), "payloads"
    )
    digest_groups = keys.groupBy("digest").agg(
        *named_aggregates(
            refers_to="min(page_id)",
            original_url="min_by(url, page_id)",
            copies="count(*)",
        )
    )
    originals = materialise(
        digest_groups.where("copies > 1").drop("copies"), "originals"
    )
    revisits = materialise(
        keys.drop("url").join(originals, "digest").where("page_id > refers_to"),
        "revisits",
    )
    equivalent_rows = (
        revisits.selectExpr(
            "sum(octet_length(concat_ws('', digest, original_url)) DIV 16)"
        ).first()[0]
        or 0
    )
    join_hint = "broadcast" if equivalent_rows <= MAX_BROADCAST_ROWS else "shuffle_hash"
    return pages.join(revisits.hint(join_hint), ["page_id", "digest"], "left")


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record for each row of `page_id`, `url` and `html` to a new folder, dated `fetched_at` (UTC).

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the smallest page id is written as the response
    and the others as revisits. Page ids are stored in the Page-ID and Refers-To-Page-ID headers. A task rolls over to a
    new file when the current one reaches `archive_bytes`. Returns the `name`, `n_records` and `n_bytes` of each file.

    Null html becomes an empty payload, and long pages are not truncated. A null or empty URL is written as about:blank,
    and spaces and control characters in URLs are percent-encoded. A page without an id is always a response. Duplicate
    rows produce duplicate records of the same type. Empty input produces an empty folder. Other columns are ignored.
    """
    folder, date = (
        create_empty_folder(pages.sparkSession, folder),
        f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}",
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in iter_batch_slices(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        gzip_members = (
            zlib.compress(_record(page, date), wbits=_GZIP_WBITS) for page in rows
        )
        for file_index, first_member in enumerate(gzip_members):
            name = f"pages-{TaskContext.get().partitionId():07}-{file_index:05}.warc.gz"
            n_records = 0
            n_bytes = 0
            with create_file(folder, name) as archive:
                for member in chain([first_member], gzip_members):
                    n_records, n_bytes = n_records + 1, n_bytes + archive.write(member)
                    if n_bytes >= archive_bytes:
                        break
            yield pa.RecordBatch.from_pylist(
                [{"name": name, "n_records": n_records, "n_bytes": n_bytes}]
            )

    payloads = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("BINARY").alias("payload")
    )
    payloads = payloads.withColumns(
        {"digest": sha2("payload", 256), "payload_bytes": length("payload")}
    )
    # Sort deterministically so that a retried task writes identical files.
    records = _with_originals(payloads, min_revisit_bytes).sortWithinPartitions(
        "page_id", "digest", "url"
    )
    return materialise(
        records.mapInArrow(
            write_partition, "name STRING, n_records BIGINT, n_bytes BIGINT"
        ),
        "archives",
    )


def _fields(header_block: bytes) -> dict[str, str]:
    """Parse the header fields after the first line into a dict keyed by lower-case name.

    Folded lines are joined. If a name is repeated, its last value is kept.
    """
    lines = re.sub(r"\r\n[ \t]+", " ", header_block.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


class _ArchiveReader:
    """Buffered reader that locates and decodes the WARC records in an open file."""

    def __init__(self, file: pa.NativeFile, path: str):
        self._file = file
        self._path = path
        self._size = file.size()
        self._buffer, self._buffer_at = b"", 0

    def _bytes(self, offset: int, count: int) -> bytes:
        end = min(offset + count, self._size)
        if offset < self._buffer_at or end > self._buffer_at + len(self._buffer):
            self._buffer, self._buffer_at = (
                self._file.read_at(min(_READ_BYTES, self._size - offset), offset),
                offset,
            )
        return self._buffer[offset - self._buffer_at : end - self._buffer_at]

    def _record(self, offset: int) -> dict | None:
        """Decode the record at `offset`, or return None unless a gzip member there holds exactly one complete record.

        Decompression stops as soon as the content exceeds the length declared in its header.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = offset
        headers = None
        block_start = 0
        limit = _MAX_HEADER_BYTES
        while not decompressor.eof:
            chunk = self._bytes(position, _INFLATE_BYTES)
            position += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or (
                len(content) >= _VERSION_LINE_BYTES and not _VERSION_LINE.match(content)
            ):
                return None
            if headers is None and (header_end := content.find(_BLANK_LINE)) >= 0:
                headers = _fields(content[:header_end])
                block_start = header_end + len(_BLANK_LINE)
                if not (
                    length_match := re.fullmatch(
                        "0*([0-9]{1,18})", headers.get("content-length", "")
                    )
                ):
                    return None
                limit = block_start + int(length_match[1]) + len(_BLANK_LINE)
            if len(content) > limit:
                return None
        if len(content) != limit or not content.endswith(_BLANK_LINE):
            return None
        block = bytes(memoryview(content)[block_start : -len(_BLANK_LINE)])
        is_http = headers.get("content-type", "").startswith("application/http")
        http_header_block, _, payload = (
            block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
        )
        return {
            "path": self._path,
            "offset": offset,
            "length": position - len(decompressor.unused_data) - offset,
            "record_type": headers.get("warc-type"),
            "url": headers.get("warc-target-uri"),
            "headers": headers,
            "http_headers": _fields(http_header_block),
            "payload": payload,
        }

    def _is_boundary(self, offset: int) -> bool:
        """Check that valid records run from `offset` to EOF, or further than an archive nested in a payload could."""
        position = offset
        while position < self._size and position <= offset + _MAX_STORED_BLOCK_BYTES:
            if not (record := self._record(position)):
                return False
            position += record["length"]
        return True

    def _magic_offsets(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, _INFLATE_BYTES):
            chunk = self._bytes(
                chunk_start,
                min(_INFLATE_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
            )

    def records(self, start: int, end: int) -> Iterator[dict]:
        """Yield the records that start in the byte range [start, end).

        The offset after the last record gets the same boundary check that the next split applies, so corruption is
        never silently skipped.
        """
        offset = (
            next(filter(self._is_boundary, self._magic_offsets(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < end and (record := self._record(offset)):
            yield record
            offset += record["length"]
        if not self._is_boundary(offset):
            raise CorruptArchiveError(
                f"{self._path} is damaged at or soon after byte {offset}"
            )


def _iter_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record["payload"]) + record["length"]
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read every record of the `.warc.gz` files at `path` as RECORD_SCHEMA, in splits of `split_bytes`.

    `offset` and `length` locate the record's gzip member. Header names are lower-cased. The payload is the stored body
    for an HTTP message, and the whole content block for any other record. The result does not depend on `split_bytes`.
    An empty file or folder yields no records, and a corrupt file fails the job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .where("length > 0")
    )
    starts = explode(
        sequence(
            lit(0).cast("BIGINT"), col("length") - 1, lit(split_bytes).cast("BIGINT")
        )
    )
    splits = files.select("path", "length", starts.alias("start"))
    splits = splits.select(
        "path", "start", least("length", col("start") + split_bytes).alias("end")
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(split["path"]) as file:
                yield from _ArchiveReader(file, split["path"]).records(
                    split["start"], split["end"]
                )

    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(
        total_bytes // max(split_bytes, _READ_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    return splits.repartition(n_tasks).mapInArrow(
        lambda batches: _iter_record_batches(read_splits(batches), schema),
        RECORD_SCHEMA,
    )
