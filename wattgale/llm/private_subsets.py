"""Count each text's private segment subsets: those that occur in no other text of the corpus.

There is about one subset for every two words, far too many to shuffle as individual rows. Instead, a task deduplicates
the subsets of a block of texts and packs them into one row (a packet) per hash bucket, at 8 bytes per subset. Each
bucket returns the owners of its duplicate subsets, and each block subtracts those from its per-text counts.
A hash collision can only cause an undercount.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wattgale.llm.frames import get_shuffle_partitions
from wattgale.llm.shingles import iter_segment_entries
from wattgale.llm.tasks import SLICE_BYTES, sizes_to_offsets, runs

SUBSETS_PER_BLOCK = 2**20

# An entry packs the low bits of a signature with an owner id: twice the text's index in its block, plus one for the
# lower band. The high bits of the signature determine the bucket.
_OWNER_BITS = 20
_MULTIPLE_OWNERS = 2**_OWNER_BITS - 1
# Each text counts as at least this many bytes and subsets, so that a block's owner ids fit in `_OWNER_BITS`.
_MIN_SIZE = 16
# Bytes of input text per bucket, which gives about three million entries.
_BYTES_PER_BUCKET = 2**25


def _flag_duplicates(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the sorted values: equal to the previous value, and equal to either neighbour."""
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous[:-1], equals_previous[:-1] | equals_previous[1:]


def _blocks(
    batches: Iterable[pa.RecordBatch], width: int, percent: int, block_subsets: int
) -> Iterator[tuple]:
    """Yield blocks of about `block_subsets` subsets: (non-text columns plus `n_shingles`, signatures, owner ids)."""
    rows, signatures, owners, n_rows = [], [], [], 0
    for batch in batches:
        for row_slice in runs(
            pc.binary_length(batch["text"]).to_numpy() + _MIN_SIZE, SLICE_BYTES
        ):
            bands = list(
                iter_segment_entries(
                    batch["text"][row_slice], width, percent, deletions=False
                )
            )
            for is_lower_band, band in enumerate(bands):
                signatures.append(
                    band["signature"][band["segment"] >= 0].view(np.uint64)
                )
                owners.append(
                    2 * (n_rows + band["row"][band["segment"] >= 0].astype(np.int32))
                    + is_lower_band
                )
            shingle_counts = bands[0]["n_shingles"][bands[0]["segment"] < 0]
            # Copy the rows, since a slice would keep the texts of the whole batch in memory.
            passthrough = batch.drop_columns("text").take(
                np.arange(row_slice.start, row_slice.stop)
            )
            rows.append(
                passthrough.append_column(
                    "n_shingles", pa.array(shingle_counts)
                ).to_struct_array()
            )
            n_rows += len(shingle_counts)
            if max(sum(map(len, owners)), _MIN_SIZE * n_rows) >= block_subsets:
                yield pa.concat_arrays(rows), np.concatenate(
                    signatures
                ), np.concatenate(owners)
                rows, signatures, owners, n_rows = [], [], [], 0
    if rows:
        yield pa.concat_arrays(rows), np.concatenate(signatures), np.concatenate(owners)


def _partition_into_packets(
    block_id: int,
    rows: pa.Array,
    signatures: np.ndarray,
    owners: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    """Partition a block's `entries` by bucket, and append a row with its `rows` and `counts` of block-unique subsets."""
    order = np.argsort(signatures)
    signatures = signatures[order]
    owners = owners[order]
    equals_previous, is_shared = _flag_duplicates(signatures)
    counts = np.bincount(owners[~is_shared], minlength=2 * len(rows))
    signatures = signatures[~equals_previous]
    owners = np.where(is_shared, _MULTIPLE_OWNERS, owners)[~equals_previous]
    buckets = ((signatures >> 64 - _OWNER_BITS) * n_buckets >> _OWNER_BITS).astype(
        np.int32
    )
    bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))

    def pack_into_last_row(values: pa.Array | np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            [0] * (len(bucket_starts) + 1) + [len(values)], values
        )

    entries = (signatures << _OWNER_BITS).view(np.int64) | owners
    return pa.record_batch(
        {
            "block": np.full(len(bucket_starts) + 1, block_id),
            "bucket": np.append(
                buckets[bucket_starts], np.int32(hash((block_id,)) % n_buckets)
            ),
            "entries": pa.ListArray.from_arrays(
                [*bucket_starts.tolist(), len(entries), len(entries)], entries
            ),
            "rows": pack_into_last_row(rows),
            "counts": pack_into_last_row(counts),
        }
    )


def _filter_shared_owners(packets: pa.Table) -> pa.Table:
    """Reduce the `entries` of one bucket's packets to the owner ids of subsets that also occur in another block."""
    entry_lists = packets["entries"].combine_chunks()
    entries = entry_lists.flatten().to_numpy()
    is_shared = _flag_duplicates(np.sort(entries >> _OWNER_BITS))[1]
    shared_indices = np.sort(np.argsort(entries)[is_shared])
    shared_indices = shared_indices[
        entries[shared_indices] & _MULTIPLE_OWNERS != _MULTIPLE_OWNERS
    ]
    offsets = np.searchsorted(
        shared_indices, sizes_to_offsets(entry_lists.value_lengths().to_numpy())
    ).astype(np.int32)
    return packets.set_column(
        2,
        "entries",
        pa.ListArray.from_arrays(offsets, entries[shared_indices] & _MULTIPLE_OWNERS),
    )


def _append_private_counts(answers: pa.Table) -> pa.Table:
    rows, counts, shared_owners = (
        pc.list_flatten(answers[name]) for name in ("rows", "counts", "entries")
    )
    private_counts = counts.to_numpy() - np.bincount(
        shared_owners.to_numpy(), minlength=len(counts)
    )
    rows = pa.Table.from_struct_array(rows)
    return rows.append_column("n_private", [private_counts[::2]]).append_column(
        "n_private_below", [private_counts[1::2]]
    )


def count_private_subsets(
    texts_df: DataFrame,
    width: int,
    percent: int,
    text_bytes: int,
    block_subsets: int = SUBSETS_PER_BLOCK,
) -> DataFrame:
    """Replace `text` with `n_shingles`, `n_private` for the text's band and `n_private_below` for the band below.

    `text_bytes` is the approximate total text size and sets the number of buckets. A retried task must receive the
    same rows in the same order, as it does from a materialised table or a sort-merge join.
    """
    n_partitions = get_shuffle_partitions(texts_df.sparkSession)
    n_buckets = min(max(n_partitions, text_bytes // _BYTES_PER_BUCKET), 2**_OWNER_BITS)

    def build_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(
            _blocks(batches, width, percent, block_subsets)
        ):
            yield _partition_into_packets(
                TaskContext.get().partitionId() << 32 | block_index, *block, n_buckets
            )

    row_schema = f"{texts_df.drop('text').schema.toDDL()}, n_shingles BIGINT"
    packet_schema = f"block BIGINT, bucket INT, entries ARRAY<BIGINT>, rows ARRAY<STRUCT<{row_schema}>>, counts ARRAY<BIGINT>"
    by_bucket = (
        texts_df.mapInArrow(build_packets, packet_schema)
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
    )
    by_block = by_bucket.applyInArrow(_filter_shared_owners, packet_schema).groupBy(
        "block"
    )
    return by_block.applyInArrow(
        _append_private_counts,
        f"{row_schema}, n_private BIGINT, n_private_below BIGINT",
    )
