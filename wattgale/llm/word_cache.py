"""Encode batches of texts word by word through a per-worker cache, so the tokenizer only runs on cache misses."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattgale.llm.tasks import sizes_to_offsets

IDS_TYPE = pa.list_(pa.int32())

# Texts are split before these characters when they follow a letter, so that "word" and "word," share a cache entry.
TRAILING_PUNCTUATION = ".,;:!?)#$%&*"

# Gives a 128 MiB hash table.
SLOT_BITS = 21

_KEY_BYTES = 24
_KEY_COLUMNS = _KEY_BYTES // 4
_IDS_PER_SLOT = 10
_KEY_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
_MULTIBYTE_SPACE_INNER_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts`, and their start offsets followed by the final end offset."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary())), b""
    )
    return np.frombuffer(joined[0].as_py(), np.uint8), sizes_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return segment offsets, splitting at text boundaries and at ASCII whitespace or punctuation that ends a word."""
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 4)
    is_punctuation = np.isin(np.arange(256), list(TRAILING_PUNCTUATION.encode())).take(
        data
    )
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    for byte in _MULTIBYTE_SPACE_INNER_BYTES:
        is_boundary[2:-1] &= data[:-2] != byte
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Token id cache that matches `encode`, provided `encode` never merges a word with trailing space or punctuation.

    The cache is a fixed-size, direct-mapped table with 64 bytes per slot. Each segment hashes to one slot and evicts the
    previous entry. Slots store the full key, so a hash collision never causes a false hit. Long segments are not cached.
    """

    def __init__(self, encode: Callable[[str], list[int]], slot_bits: int = SLOT_BITS):
        self._encode, self._slot_bits = encode, slot_bits
        self._slots = np.zeros((2**slot_bits, _KEY_COLUMNS + _IDS_PER_SLOT), np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = _get_bytes_and_offsets(texts)
        offsets = _find_split_offsets(data, text_offsets)
        segments = pa.Array.from_buffers(
            pa.large_string(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        dict_encoded = segments.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(offsets, text_offsets)), ids.values
        )

    def _look_up(self, segments: pa.Array) -> pa.ListArray:
        data, offsets = _get_bytes_and_offsets(segments)
        sizes = np.minimum(np.diff(offsets), _KEY_BYTES)
        keys = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES
        )[offsets[:-1]]
        # Pad keys with 0xFF, which never occurs in UTF-8.
        keys |= np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).take(
            sizes, axis=0
        )
        hashes = keys.view(np.uint64) @ _KEY_MULTIPLIERS
        slot_indices = (
            (hashes ^ (hashes >> 32)) * _KEY_MULTIPLIERS[0] >> (64 - self._slot_bits)
        ).astype(np.intp)
        keys = keys.view(np.int32)
        slots = self._slots.take(slot_indices, axis=0)
        is_hit = (slots[:, :_KEY_COLUMNS] == keys).all(axis=1) & (sizes < _KEY_BYTES)

        cached = slots[is_hit, _KEY_COLUMNS:]
        hit_ids = pa.ListArray.from_arrays(
            sizes_to_offsets((cached >= 0).sum(axis=1)).astype(np.int32),
            cached[cached >= 0],
        )
        misses = np.flatnonzero(~is_hit)
        miss_ids = pa.array(
            [self._encode(segment) for segment in segments.take(misses).to_pylist()],
            IDS_TYPE,
        )
        is_cacheable = (sizes[misses] < _KEY_BYTES) & (
            miss_ids.value_lengths().to_numpy() <= _IDS_PER_SLOT
        )
        self._store(
            slot_indices[misses[is_cacheable]],
            keys[misses[is_cacheable]],
            miss_ids.filter(is_cacheable),
        )
        return pa.concat_arrays([hit_ids, miss_ids]).take(
            np.where(is_hit, is_hit.cumsum(), len(hit_ids) + (~is_hit).cumsum()) - 1
        )

    def _store(
        self, slot_indices: np.ndarray, keys: np.ndarray, ids: pa.ListArray
    ) -> None:
        padded_ids = np.full((len(ids), _IDS_PER_SLOT), -1, np.int32)
        padded_ids[
            np.arange(_IDS_PER_SLOT) < ids.value_lengths().to_numpy()[:, None]
        ] = ids.flatten()
        self._slots[slot_indices] = np.hstack([keys, padded_ids])
