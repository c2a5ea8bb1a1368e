"""Word shingling for batches of texts: segment entries for the index and exact overlap counts for verification."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wattgale.llm.tasks import sizes_to_offsets
from wattgale.llm.words import ODD_MULTIPLIER, WordSplitter, hash_ngrams, hash_words

_SPLITTER = WordSplitter(r"[\x20\x09-\x0D]")

# Segments in a band for each shingle by which its largest set may differ from a match. Some segments are empty, so the
# headroom lets the non-empty ones still outnumber the differences.
_SEGMENTS_PER_DIFFERENCE = 1.3
_MIN_SEGMENTS = 32
_MATRIX_CELLS = 2**21


def _build_shingle_windows(
    texts: pa.Array, width: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, the flattened word ids, each window's start offset, and the window count per text.

    A text with at least one word but fewer than `width` is padded with -1 to form a single window.
    """
    words = _SPLITTER.split(texts)
    encoded = words.values.dictionary_encode()
    word_counts = np.diff(words.bounds)
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    word_ids = np.insert(
        encoded.indices.to_numpy(),
        np.repeat(words.bounds[1:], padded_counts - word_counts),
        -1,
    )
    n_windows = np.maximum(padded_counts - width + 1, 0)
    starts = np.arange(n_windows.sum()) + np.repeat(
        sizes_to_offsets(padded_counts - n_windows)[:-1], n_windows
    )
    return encoded.dictionary, word_ids, starts, n_windows


def _mark_run_starts(values: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value or start a new group."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    is_run_start[sizes_to_offsets(group_sizes[group_sizes > 0])[:-1]] = True
    return is_run_start


def compute_shingle_hash_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
    vocabulary, word_ids, starts, n_windows = _build_shingle_windows(texts, width)
    hashes = hash_ngrams(
        np.append(hash_words(vocabulary), np.uint64(0))[word_ids], width
    )[starts]
    # Without this non-linear mixing step, hash sums would not change when words move between shingles.
    hashes ^= hashes >> 32
    offsets = sizes_to_offsets(n_windows)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    unique_indices = np.flatnonzero(_mark_run_starts(hashes, n_windows))
    return hashes[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))


def _build_band_entries(
    hashes: np.ndarray,
    sizes: np.ndarray,
    bands: np.ndarray,
    percent: int,
    deletions: bool,
) -> dict:
    """Build each set's index entries for its given band. A segment is a hash range, so its members are contiguous."""
    n_segments = np.maximum(
        _SEGMENTS_PER_DIFFERENCE * (100 - percent) / percent * 2.0**bands, _MIN_SEGMENTS
    )
    segment_ids = (
        (hashes >> 32) * np.repeat(n_segments.astype(np.uint64), sizes)
    ) >> 32
    starts = np.flatnonzero(_mark_run_starts(segment_ids, sizes))
    subset_sizes = np.diff(starts, append=len(hashes))
    offsets = np.searchsorted(starts, sizes_to_offsets(sizes))
    rows = np.repeat(np.arange(len(sizes)), np.diff(offsets))
    levels = np.minimum(subset_sizes, 2)
    band_signatures = bands.astype(np.uint64) * ODD_MULTIPLIER
    signatures = np.add.reduceat(hashes, starts) + band_signatures[rows]

    def make_entries(row, signature, segment, level, is_deletion):
        return np.broadcast_arrays(
            row,
            signature.view(np.int64),
            np.int32(segment),
            np.int8(level),
            is_deletion,
        )

    parts = [
        make_entries(np.arange(len(sizes)), band_signatures, -1, 0, False),
        make_entries(rows, signatures, segment_ids[starts], levels, False),
    ]
    if deletions:
        subset_ids = np.repeat(np.arange(len(starts)), subset_sizes)
        deleted_idx = np.flatnonzero(subset_sizes[subset_ids] > 1)
        deletion_signatures = signatures[subset_ids[deleted_idx]] - hashes[deleted_idx]
        parts.append(
            make_entries(
                rows[subset_ids[deleted_idx]],
                deletion_signatures,
                segment_ids[deleted_idx],
                2,
                True,
            )
        )
    columns = dict(
        zip(
            ("row", "signature", "segment", "levels", "is_deletion"),
            map(np.concatenate, zip(*parts)),
        )
    )
    return columns | {
        "all_levels": np.diff(sizes_to_offsets(levels)[offsets]).astype(np.int32)[
            columns["row"]
        ]
    }


def iter_segment_entries(
    texts: pa.Array, width: int, percent: int, deletions: bool
) -> Iterator[dict[str, np.ndarray]]:
    """Yield columnar index entries for each text's own size band, then for the band below if it could hold a match.

    A set of n shingles belongs to band `bit_length(n)`. Each text (`row`) and band gets one entry for the whole band
    (segment -1), one per non-empty segment and, if `deletions` is set, one per single-shingle deletion from a segment
    with two or more shingles. `levels` is 2 for those segments and 1 for single-shingle segments, and `all_levels` is
    their sum. Identical subsets in the same band have the same signature.
    """
    hashes, sizes = compute_shingle_hash_sets(texts, width)
    own_bands = np.frexp(sizes)[1]
    min_bands = np.frexp(-(-sizes * percent // 100))[1]
    for is_own_band, mask, bands in (
        (True, sizes >= 0, own_bands),
        (False, min_bands < own_bands, min_bands),
    ):
        columns = _build_band_entries(
            hashes[np.repeat(mask, sizes)], sizes[mask], bands[mask], percent, deletions
        )
        rows = np.flatnonzero(mask)[columns["row"]]
        yield columns | {
            "row": rows,
            "n_shingles": sizes[rows],
            "is_own_band": np.full(len(rows), is_own_band),
        }


def count_shared_shingles(
    texts: pa.Array, width: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared shingle count for each pair of different `left` and `right` texts, and every text's set size.

    Shingles are compared as word sequences rather than hashes. The counts are a product of incidence matrices,
    computed in blocks of shingles to bound memory use.
    """
    _, word_ids, starts, n_windows = _build_shingle_windows(texts, width)
    shingle_buffer = pa.py_buffer(
        np.ascontiguousarray(word_ids[starts[:, None] + np.arange(width)])
    )
    shingles = pa.Array.from_buffers(
        pa.binary(word_ids.itemsize * width), len(starts), [None, shingle_buffer]
    )
    flat_indices = shingles.dictionary_encode().indices.to_numpy().astype(
        np.int64
    ) * len(texts)
    flat_indices = np.sort(flat_indices + np.repeat(np.arange(len(texts)), n_windows))
    shingle_ids, rows = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(texts)
    )
    sizes = np.bincount(rows, minlength=len(texts))
    is_shared = np.bincount(shingle_ids) > 1
    rows = rows[is_shared[shingle_ids]]
    columns = (is_shared.cumsum() - 1)[shingle_ids[is_shared[shingle_ids]]]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    block_size = max(_MATRIX_CELLS // len(texts), 1)
    for block_start in range(0, is_shared.sum(), block_size):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + block_size])
        )
        incidence = np.zeros(
            (len(texts), columns[block][-1] - block_start + 1), np.float32
        )
        incidence[rows[block], columns[block] - block_start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps, sizes
