"""Feature hashing of all word n-grams in a batch of texts, without building the n-gram strings.

A CRC is linear: the CRC of `a + b` is the CRC of `b`, XOR a function of the CRC of `a` and the length of `b`. So only
the distinct words are hashed, and each longer n-gram costs four table lookups.
"""

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow.compute as pc

from wattgale.llm.words import Words


def _build_crc_shift_tables(lengths: list[int]) -> np.ndarray:
    """Build lookup tables that advance a CRC by each of `lengths` bytes: one per CRC byte, 256 entries per length."""
    basis_crcs = [
        [crc32(zeros, 1 << bit) for bit in range(32)] + [crc32(zeros)]
        for zeros in map(bytes, lengths)
    ]
    basis_crcs = np.array(basis_crcs, np.uint32).reshape(-1, 33).T
    bit_contributions = (basis_crcs[:32] ^ basis_crcs[32]).reshape(
        4, 8, len(lengths), 1
    )
    tables = np.zeros((4, len(lengths), 256), np.uint32)
    for bit in range(8):
        tables[:, :, 1 << bit : 2 << bit] = (
            tables[:, :, : 1 << bit] ^ bit_contributions[:, bit]
        )
    return tables.reshape(4, 256 * len(lengths))


def ngram_buckets(words: Words, max_order: int, n_buckets: int) -> Iterator[np.ndarray]:
    """Yield, for orders 1 to `max_order`, the bucket of the n-gram ending at each word, or `n_buckets` if there is none.

    The bucket is the CRC-32 of the words, joined by single spaces, modulo `n_buckets`.
    """
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary.to_pylist()
    word_ids = encoded.indices.to_numpy()
    word_crcs = np.fromiter(map(crc32, vocabulary), np.uint32, len(vocabulary))
    suffix_crcs = np.fromiter(
        (crc32(b" " + word) for word in vocabulary), np.uint32, len(vocabulary)
    )[word_ids]
    lengths, length_indices = np.unique(
        pc.binary_length(encoded.dictionary).to_numpy() + 1, return_inverse=True
    )
    tables = _build_crc_shift_tables(lengths.tolist())
    table_offsets = (256 * length_indices)[word_ids]
    word_positions = np.arange(len(word_ids)) - np.repeat(
        words.bounds[:-1], np.diff(words.bounds)
    )

    ngram_crcs = word_crcs[word_ids]
    yield ngram_crcs % n_buckets
    for order in range(2, max_order + 1):
        prefix_crcs = np.roll(ngram_crcs, 1)
        ngram_crcs = suffix_crcs.copy()
        for byte_index, table in enumerate(tables):
            ngram_crcs ^= table[table_offsets + (prefix_crcs >> 8 * byte_index & 0xFF)]
        yield np.where(word_positions >= order - 1, ngram_crcs % n_buckets, n_buckets)
