"""Tokenise a corpus by segmenting each distinct chunk once, using a per-split semi-join (Blanas et al., 2010).

1. Each task groups its texts into blocks and emits lookup requests for each block's distinct chunks, one row per
   hash bucket.
2. Requests are shuffled by bucket, and every distinct chunk in the corpus is segmented once.
3. Responses are written partitioned by block, in request order.
4. In a second scan, each block reads its own partition and maps the token ids back to its chunk positions.

Full texts and positions are never shuffled, and the table is not broadcast. A chunk costs one entry per block it occurs
in, however frequent it is. Blocks are keyed by a digest of their distinct chunks, so a block cannot read the wrong
responses.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from wattgale.llm.files import read_parquet_folder
from wattgale.llm.frames import get_shuffle_partitions, shuffles_removed
from wattgale.llm.tasks import (
    SLICE_BYTES,
    WorkerSingleton,
    concat_ranges,
    sizes_to_offsets,
    sanitize_utf8,
)
from wattgale.sources.storage import qualify_path, scratch_folder

BLOCK_BYTES = 2**25

# A task caches the segmented chunks of only one bucket at a time.
_MIN_BUCKETS = 1024
_BUCKETS_PER_TASK = 4
# Per-row overhead added to each text's size, which bounds the number of rows in a block.
_ROW_BYTES = 32
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


class Segmenter(Protocol):
    """A tokenizer that encodes a text by concatenating the token ids of its chunks."""

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into chunks of UTF-8 bytes."""

    def segment(self, chunk: bytes) -> list[int]:
        """Return the token ids of one chunk."""


def _blocks(
    batches: Iterable[pa.Array], block_bytes: int
) -> Iterator[Iterator[pa.Array]]:
    """Group a task's texts into blocks of small slices. Block boundaries are independent of input batching."""
    slice_bytes = min(SLICE_BYTES, block_bytes)

    def iter_keyed_slices() -> Iterator[tuple[int, pa.Array]]:
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + sizes_to_offsets(
                pc.binary_length(batch).to_numpy() + _ROW_BYTES
            )
            slice_ids = offsets[:-1] // slice_bytes
            bytes_seen = offsets[-1]
            for start, stop in pairwise(
                [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(batch)]
            ):
                yield slice_ids[start] * slice_bytes // block_bytes, batch[start:stop]

    return (
        map(itemgetter(1), group)
        for _, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


class _ChunkBlock:
    """The dictionary-encoded chunks of a block of texts. `distinct` is the dictionary and `name` is its digest."""

    def __init__(self, parts: Iterable[pa.Array], segmenter: Segmenter):
        chunks = [segmenter.cut(texts) for texts in parts]
        encoded = pa.concat_arrays([part.values for part in chunks]).dictionary_encode()
        split_points = sizes_to_offsets([len(part.values) for part in chunks])[1:-1]
        self._numbers = np.split(encoded.indices.to_numpy(), split_points)
        self._text_bounds = [part.offsets.to_numpy() for part in chunks]
        self.distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.name = xxh3_128_hexdigest(_SEPARATOR.join(self.distinct))

    def by_bucket(self, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the distinct chunks by hash bucket (request order) and the sorted buckets."""
        buckets = (
            np.fromiter(
                map(xxh3_64_intdigest, self.distinct), np.uint64, len(self.distinct)
            )
            % n_buckets
        )
        order = np.argsort(buckets, kind="stable")
        return order, buckets[order].astype(np.int32)

    def joined(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[pa.ListArray]:
        """Yield the texts' token ids, one array per slice, given each distinct chunk's start and size in `ids`."""
        for chunk_indices, text_offsets in zip(self._numbers, self._text_bounds):
            counts = sizes[chunk_indices]
            values = ids[concat_ranges(starts[chunk_indices], counts)].astype(np.int32)
            yield pa.ListArray.from_arrays(
                sizes_to_offsets(counts)[text_offsets].astype(np.int32), values
            )


@dataclass(frozen=True)
class ChunkTable:
    """Lookup table of token ids for a corpus's distinct chunks, partitioned by block on shared storage."""

    segmenter: WorkerSingleton
    vocabulary_size: int
    folder: str
    n_buckets: int
    block_bytes: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        text_col: str,
        segmenter: WorkerSingleton,
        vocabulary_size: int,
        block_bytes: int = BLOCK_BYTES,
    ) -> "ChunkTable":
        """Build the table by segmenting every distinct chunk once, using each worker's `Segmenter`."""
        spark = docs.sparkSession
        n_tasks = get_shuffle_partitions(spark)
        folder = qualify_path(spark, f"{scratch_folder(spark, 'chunks')}/ids")
        table = cls(
            segmenter,
            vocabulary_size,
            folder,
            max(_MIN_BUCKETS, _BUCKETS_PER_TASK * n_tasks),
            block_bytes,
        )
        requests = docs.select(sanitize_utf8(text_col).alias("text"))
        requests = requests.mapInArrow(
            table._requests, "block STRING, bucket INT, chunks BINARY"
        )
        by_bucket = requests.repartition(n_tasks, "bucket").sortWithinPartitions(
            "bucket"
        )
        responses = by_bucket.mapInArrow(
            table._answers, "block STRING, bucket INT, ids BINARY"
        )
        with shuffles_removed(spark):
            responses.repartition("block").write.parquet(
                folder, partitionBy="block", compression="zstd"
            )
        return table

    def encode(
        self,
        texts: Column,
        postprocess: Callable[[pa.ListArray], pa.Array],
        return_type: str,
    ) -> Column:
        """Return a column that encodes each text and applies `postprocess` to the token ids.

        `texts` should be the data the table was built from, read in the same way. A block missing from the table (for
        example, when row order is nondeterministic) falls back to segmenting its chunks locally, with the same result.
        """

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for parts in _blocks(batches, self.block_bytes):
                yield from map(
                    postprocess, self._ids(_ChunkBlock(parts, self.segmenter.get()))
                )

        # Mark as nondeterministic so the optimiser neither duplicates the UDF into filters nor pushes filters below it.
        return arrow_udf(encode_batches, return_type).asNondeterministic()(
            sanitize_utf8(texts)
        )

    def _packer(self) -> Callable[[bytes], bytes]:
        """Return a function that serialises a chunk's token ids, terminated by `vocabulary_size` as a sentinel."""
        segment = self.segmenter.get().segment
        sentinel = self.vocabulary_size
        dtype = np.min_scalar_type(sentinel)
        return lambda chunk: np.array([*segment(chunk), sentinel], dtype).tobytes()

    def _requests(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _blocks((batch["text"] for batch in batches), self.block_bytes):
            block = _ChunkBlock(parts, self.segmenter.get())
            order, buckets = block.by_bucket(self.n_buckets)
            if len(order):
                bucket_ids, starts = np.unique(buckets, return_index=True)
                chunks = [
                    _SEPARATOR.join(group)
                    for group in np.split(block.distinct[order], starts[1:])
                ]
                yield pa.record_batch(
                    {
                        "block": [block.name] * len(bucket_ids),
                        "bucket": bucket_ids,
                        "chunks": chunks,
                    }
                )

    def _answers(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, current_bucket, cache = self._packer(), None, {}
        for batch in batches:
            responses = []
            for bucket, request in zip(batch["bucket"].to_pylist(), batch["chunks"]):
                if bucket != current_bucket:
                    current_bucket, cache = bucket, {}
                chunks = request.as_py().split(_SEPARATOR)
                cache.update(
                    (chunk, pack(chunk)) for chunk in chunks if chunk not in cache
                )
                responses.append(b"".join(map(cache.__getitem__, chunks)))
            yield batch.select(["block", "bucket"]).append_column(
                "ids", pa.array(responses, pa.binary())
            )

    def _ids(self, block: _ChunkBlock) -> Iterator[pa.ListArray]:
        order, _ = block.by_bucket(self.n_buckets)
        stored = read_parquet_folder(f"{self.folder}/block={block.name}")
        packed = (
            stored.sort_by("bucket")["ids"].to_pylist()
            if stored
            else map(self._packer(), block.distinct[order])
        )
        ids = np.frombuffer(b"".join(packed), np.min_scalar_type(self.vocabulary_size))
        ends = np.flatnonzero(ids == self.vocabulary_size)
        inverse_order = np.argsort(order)
        sizes = np.diff(ends, prepend=-1) - 1
        return block.joined(ids, (ends - sizes)[inverse_order], sizes[inverse_order])
