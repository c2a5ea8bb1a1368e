"""Byte-pair encoding (Sennrich et al., 2016) and decoding, using the vocabulary and merges of a tokenizer file.

Merging and decoding are implemented here. Only normalisation and pre-tokenization are delegated to the tokenizers
library, because their results depend on the Unicode tables it was built with.
"""

import json
import re
from collections.abc import Iterator, Mapping
from copy import copy
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from wattgale.llm.frames import with_struct_fields
from wattgale.llm.tasks import WorkerSingleton, map_texts, sizes_to_offsets, runs
from wattgale.llm.tokenizing import TokenizerFile, make_batch_encoder
from wattgale.llm.word_cache import SLOT_BITS

_MERGED_SYMBOL = -1
_IDS_PER_SLICE = 2**18


def merge_symbols(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost on a tie. `merges` maps a pair to (rank, merged id).

    Symbols are stored in a doubly linked list and candidate merges in a min-heap. The heap uses lazy deletion: entries
    invalidated by a neighbouring merge are skipped when popped. Runs in O(n log n) for a word of n symbols.
    """
    n_symbols = len(symbols)
    symbols = [*symbols, _MERGED_SYMBOL]
    next_pos = list(range(1, n_symbols + 2))
    prev_pos = list(range(-1, n_symbols))
    heap = [
        (merge, left)
        for left, pair in enumerate(pairwise(symbols))
        if (merge := merges.get(pair))
    ]
    heapify(heap)
    while heap:
        merge, left = heappop(heap)
        right = next_pos[left]
        if merges.get((symbols[left], symbols[right])) != merge:
            continue
        symbols[left], symbols[right] = merge[1], _MERGED_SYMBOL
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for position in (prev_pos[left], left):
            if position >= 0 and (
                merge := merges.get((symbols[position], symbols[next_pos[position]]))
            ):
                heappush(heap, (merge, position))
    return [symbol for symbol in symbols if symbol != _MERGED_SYMBOL]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible Latin-1 bytes map to themselves; the rest start at U+0100."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {
        chr(0x100 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(spec["normalizer"]),
    )
    unsupported = [
        *[model["type"]] * (model["type"] != "BPE"),
        *(option for option in options if model.get(option)),
        *(flag for flag in flags if any(token[flag] for token in spec["added_tokens"])),
        *(
            decoder["type"]
            for decoder in [spec["decoder"]]
            if decoder and decoder["type"] != "ByteLevel"
        ),
    ]
    if unsupported:
        raise ValueError(
            f"this tokenizer file needs {', '.join(unsupported)}, which is not supported"
        )


class _Codec:
    """Per-worker encoder and decoder holding the lookup tables of one tokenizer file."""

    def __init__(self, content: bytes, is_wordwise: bool, cache_bits: int = SLOT_BITS):
        spec = json.loads(content)
        self._vocabulary = vocabulary = spec["model"]["vocab"]
        self._word_end = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_pattern or '(?!)'})")

        pipeline = Tokenizer.from_str(
            json.dumps(
                {**spec, "added_tokens": [], "model": {"vocab": {}, "merges": []}}
            )
        )
        self._normaliser = pipeline.normalizer
        self._splitter = pipeline.pre_tokenizer
        # Bind to a copy: a reference cycle would keep the word cache alive in the worker long after the job ends.
        self.encode = make_batch_encoder(copy(self)._encode, is_wordwise, cache_bits)

        self._is_byte_level = bool(spec["decoder"])
        char_to_byte = _build_char_to_byte_map() if self._is_byte_level else {}
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in {**vocabulary, **self._added}.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )

    def _words(self, text: str) -> list[str]:
        text = (
            self._normaliser.normalize_str(text)
            if self._normaliser is not None
            else text
        )
        return (
            [word for word, _ in self._splitter.pre_tokenize_str(text)]
            if self._splitter is not None
            else [text]
        )

    def _encode(self, text: str) -> list[int]:
        ids = []
        for part in self._around_added.split(text):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for word in filter(None, self._words(part)):
                char_ids = map(
                    self._vocabulary.get, [*word[:-1], word[-1] + self._word_end]
                )
                ids += merge_symbols(
                    [char_id for char_id in char_ids if char_id is not None],
                    self._merges,
                )
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(np.asarray(tokens.is_valid()))[offsets]
            tokens = tokens.drop_null()
        lists = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
        if not self._is_byte_level:
            return pc.binary_join(lists, b" ").cast(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(lists, b"").to_pylist()
            ],
            pa.string(),
        )


class BytePairTokenizer:
    """Encodes and decodes columns with a BPE `.json` file, matching the output of the tokenizers library.

    Special tokens are not added, but any that appear in the text are encoded to their ids. No truncation or padding is
    applied, regardless of text length. All methods operate row by row, so duplicate rows produce duplicate results and
    empty input produces empty output. Output columns overwrite input columns of the same name.

    Each worker caches the ids of `2**cache_bits` words, at 64 bytes each. Cache size affects only memory use and speed.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_path: str, cache_bits: int = SLOT_BITS
    ):
        file = TokenizerFile(tokenizer_path)
        _validate_tokenizer_spec(json.loads(file.content))
        self._codec = WorkerSingleton(
            spark, _Codec, file.content, file.is_wordwise, cache_bits
        )

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add an `ids` column of token ids. Null or empty text produces no tokens."""
        codec = self._codec
        return docs.withColumn(
            "ids",
            map_texts(
                col(text_col), lambda texts: codec.get().encode(texts), "ARRAY<INT>"
            ),
        )

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add a `decoded` column with the text of the token ids, including special tokens.

        Byte-level tokens are mapped back to their bytes; if the file has no decoder, tokens are joined with spaces.
        Null and unknown ids are skipped, and a null array decodes to an empty string.
        """
        codec = self._codec

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in batches:
                for row_slice in runs(
                    ids.value_lengths().fill_null(0).to_numpy(), _IDS_PER_SLICE
                ):
                    yield codec.get().decode(ids[row_slice])

        return df.withColumn("decoded", arrow_udf(decode_batches, "STRING")(ids_col))

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the `ids` and `decoded` columns using a single Python UDF."""
        codec = self._codec

        def encode_decode(texts: pa.Array) -> pa.Array:
            ids = codec.get().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.get().decode(ids)], ["ids", "decoded"]
            )

        return with_struct_fields(
            docs,
            map_texts(
                col(text_col), encode_decode, "STRUCT<ids: ARRAY<INT>, decoded: STRING>"
            ),
        )
