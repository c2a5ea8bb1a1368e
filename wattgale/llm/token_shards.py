"""Token ids in bit-packed shard files, for trainers that read a corpus as one long sequence.

Shard layout (all numbers are little-endian):

    blocks          `block_ids` ids each (the last may have fewer), `bits` bits per id, least significant bit first
    block offsets   int64: the byte offset of each block, followed by the end offset of the last block
    documents       per document: id (int64), id validity flag (one byte), and exclusive end token offset (int64)
    trailer         block and document counts (int64), `block_ids` and `bits` (int32), and 8 magic bytes

A Parquet manifest alongside the shards lists them in order, with each shard's starting token offset in the corpus.
It is written last, so a missing manifest indicates an incomplete job.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from wattgale.llm.files import create_file, open_file
from wattgale.llm.tasks import sizes_to_offsets, sanitize_utf8, runs, iter_batch_slices
from wattgale.llm.tokenizing import TokenizerFile, broadcast_library_encoder
from wattgale.sources.storage import qualify_path, materialise, create_empty_folder

BLOCK_IDS = 2**14
SHARD_IDS = 2**27

_MAGIC = b"WGTOKEN1"
_TRAILER = "<qqii8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)
_DOCUMENT = np.dtype([("id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_IDS_PER_BATCH = 2**20

# A batch of consecutive documents: their document table rows, with batch-relative end offsets, and their token ids.
_EncodedBatch = tuple[np.ndarray, np.ndarray]


def pack_ids(ids: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack ids using `bit_width` bits each, zero-padded to a byte boundary."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"id {ids.max()} does not fit into {bit_width} bits")
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bit_width], bitorder="little").tobytes()


def unpack_ids(packed: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first `count` ids from bit-packed bytes.

    Eight ids fill exactly `bit_width` bytes, so every eighth id has the same shift and is read by one strided view.
    """
    n_groups = -(-count // 8)
    padded = packed.ljust((n_groups + 1) * bit_width + 8, b"\0")
    ids = np.empty((n_groups, 8), "<u4")
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        ids[:, lane] = (
            np.ndarray(n_groups, "<u8", padded, byte_offset, (bit_width,)) >> shift
        ) & (2**bit_width - 1)
    return ids.ravel()[:count]


class Shard:
    """Random-access reader for an open shard file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer = file.read_at(_TRAILER_BYTES, max(file.size() - _TRAILER_BYTES, 0))
        if not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        n_blocks, n_docs, self.block_ids, self.bits, _ = struct.unpack(
            _TRAILER, trailer
        )
        metadata_size = 8 * (n_blocks + 1) + _DOCUMENT.itemsize * n_docs
        metadata = file.read_at(
            metadata_size, file.size() - _TRAILER_BYTES - metadata_size
        )
        self._block_offsets = np.frombuffer(metadata, "<i8", n_blocks + 1).tolist()
        self.documents = np.frombuffer(metadata, _DOCUMENT, n_docs, 8 * (n_blocks + 1))
        self.bounds = np.concatenate([[0], self.documents["end"]])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at shard offsets [start, stop), reading only the blocks that contain them."""
        start = max(start, 0)
        stop = min(stop, self.bounds[-1])
        if start >= stop:
            return np.empty(0, "<u4")
        first_block = start // self.block_ids
        last_block = (stop - 1) // self.block_ids
        ids = np.concatenate(
            [
                self._block(block_index)
                for block_index in range(first_block, last_block + 1)
            ]
        )
        return ids[
            start - first_block * self.block_ids : stop - first_block * self.block_ids
        ]

    def _block(self, block_index: int) -> np.ndarray:
        start, end = self._block_offsets[block_index : block_index + 2]
        return unpack_ids(
            self._file.read_at(end - start, start), self.bits, self.block_ids
        )


def _write_shard(
    file: pa.NativeFile,
    batches: Iterable[_EncodedBatch],
    bit_width: int,
    block_ids: int,
    shard_ids: int,
) -> dict:
    """Write batches until the shard reaches `shard_ids` ids or the input ends. Return the document and token counts."""
    block_sizes = []
    doc_tables = []
    n_tokens = 0
    buffer = np.empty(0, "<u4")
    for documents, ids in batches:
        documents["end"] += n_tokens
        doc_tables.append(documents)
        n_tokens += len(ids)
        buffer = np.concatenate([buffer, ids])
        while len(buffer) >= block_ids:
            block_sizes.append(file.write(pack_ids(buffer[:block_ids], bit_width)))
            buffer = buffer[block_ids:]
        if n_tokens >= shard_ids:
            break
    if len(buffer):
        block_sizes.append(file.write(pack_ids(buffer, bit_width)))
    documents = np.concatenate(doc_tables)
    file.write(
        sizes_to_offsets(block_sizes).astype("<i8").tobytes() + documents.tobytes()
    )
    file.write(
        struct.pack(
            _TRAILER, len(block_sizes), len(documents), block_ids, bit_width, _MAGIC
        )
    )
    return {"n_docs": len(documents), "n_tokens": n_tokens}


def _encoded(
    batches: Iterable[pa.RecordBatch], encode: Callable, end_id: int
) -> Iterator[_EncodedBatch]:
    for chunk in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["text"])
    ):
        ids = encode(chunk["text"])
        lengths = ids.value_lengths().to_numpy()
        documents = np.empty(len(ids), _DOCUMENT)
        documents["id"], documents["has_id"] = (
            chunk["doc_id"].fill_null(0),
            chunk["doc_id"].is_valid(),
        )
        documents["end"] = np.cumsum(lengths + 1)
        yield documents, np.insert(
            ids.flatten().to_numpy(), lengths.cumsum(), end_id
        ).astype("<u4")


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_ids: int = BLOCK_IDS,
    shard_ids: int = SHARD_IDS,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new folder in ascending document id order.

    Token ids use the smallest bit width that fits the vocabulary. Each task writes one range partition and rolls over
    to a new file once a shard reaches `shard_ids` ids. Documents are never split or truncated.

    Null or empty text is stored as just `end_id`. Null document ids sort first. Rows with duplicate ids are all kept,
    ordered by a hash of their text. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    file = TokenizerFile(tokenizer_path)
    bit_width = max(file.vocabulary_size - 1, end_id, 1).bit_length()
    encoder, folder = broadcast_library_encoder(spark, file), create_empty_folder(
        spark, folder
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = _encoded(batches, encoder.get(), end_id)
        for shard_index, first_batch in enumerate(encoded_batches):
            name = f"shard-{TaskContext.get().partitionId():07}-{shard_index:05}.tok"
            with create_file(folder, name) as shard:
                counts = _write_shard(
                    shard,
                    chain([first_batch], encoded_batches),
                    bit_width,
                    block_ids,
                    shard_ids,
                )
            yield pa.RecordBatch.from_pylist([{"name": name, **counts}])

    texts = docs.select(
        col(id_col).cast("BIGINT").alias("doc_id"),
        sanitize_utf8(text_col).alias("text"),
    )
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = materialise(
        sorted_df.mapInArrow(
            write_partition, "name STRING, n_docs BIGINT, n_tokens BIGINT"
        ),
        "shards",
    )
    start = F.sum("n_tokens").over(Window.orderBy("name")) - col("n_tokens")
    shards.withColumn("start", start).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: its file `name`, `n_docs`, `n_tokens` and `start` (token offset in the corpus)."""
    return spark.read.parquet(f"{folder}/manifest")


def read_shards(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids`.

    `ids` is an array or, with `as_bytes`, a single binary value of little-endian unsigned 32-bit integers.
    """
    folder = qualify_path(spark, folder)

    def iter_document_batches(shard: Shard, start: int) -> Iterator[pa.RecordBatch]:
        for doc_slice in runs(np.diff(shard.bounds), _IDS_PER_BATCH):
            rows = shard.documents[doc_slice]
            bounds = shard.bounds[doc_slice.start : doc_slice.stop + 1]
            ids, offsets = shard.ids(bounds[0], bounds[-1]), (
                bounds - bounds[0]
            ).astype(np.int32)
            if as_bytes:
                values = pa.array(
                    [document.tobytes() for document in np.split(ids, offsets[1:-1])]
                )
            else:
                values = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
            doc_ids = pa.array(rows["id"].copy(), mask=~rows["has_id"])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": values,
                }
            )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['name']}") as file:
                yield from iter_document_batches(Shard(file), entry["start"])

    manifest = read_manifest(spark, folder)
    schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {'BINARY' if as_bytes else 'ARRAY<INT>'}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> np.ndarray:
    """Read the token ids at corpus offsets [start, stop), such as one training sequence."""
    overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    chunks = [np.empty(0, "<u4")]
    for entry in (
        read_manifest(spark, folder).filter(overlaps).orderBy("start").collect()
    ):
        with open_file(qualify_path(spark, f"{folder}/{entry.name}")) as file:
            chunks.append(Shard(file).ids(start - entry.start, stop - entry.start))
    return np.concatenate(chunks)
