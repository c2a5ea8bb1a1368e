"""Vectorised word splitting for Arrow batches of texts, with ASCII letters lower-cased."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wattgale.llm.tasks import sizes_to_offsets

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of all texts in order, as UTF-8.

    The words of text `i` are `values[bounds[i]:bounds[i + 1]]`. `starts` and `ends` are byte offsets into the
    concatenated texts, where text `i` begins at `text_starts[i]`.
    """

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


class WordSplitter:
    """Splits lower-cased texts at the ASCII characters that match `separator`, which must include the space."""

    def __init__(self, separator: str):
        pattern = re.compile(separator.encode())
        self._table = bytes(
            0x20 if pattern.match(bytes([byte])) else byte
            for byte in bytes(range(256)).lower()
        )

    @property
    def word_pattern(self) -> str:
        """A regular expression that matches the same words in text that has not been lower-cased."""
        return "[^{}]+".format(
            "".join(
                rf"\x{byte:02X}" for byte in range(128) if self._table[byte] == 0x20
            )
        )

    def normalise(self, text: bytes) -> bytes:
        """Lower-case ASCII letters and replace each separator with a space."""
        return text.translate(self._table)

    def split(self, texts: pa.Array) -> Words:
        """Split `texts` into words. The array must not contain nulls."""
        texts = texts.cast(pa.binary())
        data = np.frombuffer(self.normalise(b" ".join(texts.to_pylist())), np.uint8)
        in_word = data != 0x20
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(ends - starts)),
            pa.py_buffer(data[in_word]),
        ]
        text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        return Words(
            values, np.searchsorted(starts, text_starts), starts, ends, text_starts
        )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word. This costs one Python call per word, so deduplicate the words first."""
    return np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling hash of the n-gram of `width` words starting at each position."""
    ngram_hashes = word_hashes.copy()
    for shift in range(1, width):
        ngram_hashes *= ODD_MULTIPLIER
        ngram_hashes[:-shift] += word_hashes[shift:]
    return ngram_hashes


# Treats runs of ASCII letters, digits and non-ASCII characters as words.
ALPHANUMERIC_SPLITTER = WordSplitter(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
