"""A partitioned suffix automaton index for a benchmark of any size, and a scanner that matches texts against it.

Spark hash-partitions the items into parts of bounded size. A task builds each part's automaton once and writes it as
flat arrays. Workers on the same machine memory-map these files and share one copy. Each part also has a bitmap of its
hashed word trigrams. No match can span an unknown trigram, so an automaton only runs where its bitmap contains every
trigram of a window. One lookup tests the bitmaps of 64 parts, so the number of parts has little effect on scan time.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_count,
    when,
    xxhash64,
)

from wattgale.llm.files import create_file, memory_map_file
from wattgale.llm.frames import get_shuffle_partitions, materialise_step
from wattgale.llm.suffix_automaton import SuffixAutomaton
from wattgale.llm.tasks import concat_ranges, sizes_to_offsets, sanitize_utf8
from wattgale.llm.words import ALPHANUMERIC_SPLITTER, Words, hash_ngrams, hash_words
from wattgale.sources.storage import qualify_path, scratch_folder

# Target size of the item text per part. Its arrays take about 6x this size, and building them takes about 150x.
PART_BYTES = 2**20

SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")

_GRAM_WORDS = 3
_SLOT_BITS = 21
_MAX_PARTS_PER_LOOKUP = 64
# Parts cached per worker. These are in-memory copies when the storage cannot be memory-mapped.
_MAX_OPEN_PARTS = 64


@dataclass(frozen=True)
class MatchLimits:
    """Match thresholds: an overlap with an item must span `words` consecutive words or `item_coverage` of the item."""

    words: int = 10
    item_coverage: float = 1.0

    def window(self, item_word_count: Column) -> Column:
        """Return the minimum match length, in words, for an item with the given word count."""
        return greatest(
            least(lit(self.words), ceil(self.item_coverage * item_word_count)), lit(1)
        )


def _slots(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the bitmap slot of the trigram starting at each word, or of the `window`-gram if that is shorter."""
    return (hash_ngrams(hashes, min(window, _GRAM_WORDS)) >> 64 - _SLOT_BITS).view(
        np.int64
    )


def _write_part(items: pa.Table, folder: str) -> pa.Table:
    """Build and write the automaton and bitmap for one part. Symbol IDs are assigned to words in hash order."""
    window = items["window"][0].as_py()
    part = items["part"][0].as_py()
    words = ALPHANUMERIC_SPLITTER.split(items["text"].combine_chunks())
    encoded = words.values.dictionary_encode()
    hashes = hash_words(encoded.dictionary)
    word_ids = encoded.indices.to_numpy()
    order = np.argsort(hashes)
    symbols = np.argsort(order)[word_ids]
    sequences = [symbols[start:stop].tolist() for start, stop in pairwise(words.bounds)]
    arrays = SuffixAutomaton.build(sequences, [window] * len(sequences)).arrays | {
        "hashes": hashes[order]
    }
    columns = {name: pa.array(values) for name, values in arrays.items()}
    columns |= {
        "words": encoded.dictionary.take(order).cast(pa.binary()),
        "item_ids": items["item_id"].combine_chunks(),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in columns.items()
        }
    )
    with create_file(folder, f"{window}-{part}.arrow") as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write(batch)
    bitmap = np.zeros(2**_SLOT_BITS, bool)
    bitmap[_slots(hashes[word_ids], window)] = True
    with create_file(folder, f"{window}-{part}.bits") as file:
        file.write(np.packbits(bitmap))
    return items.select(["window", "part"])[:1]


class _IndexPart:
    """One index part loaded from storage: its automaton, item IDs and vocabulary."""

    def __init__(self, folder: str, window: int, part: int):
        batch = pa.ipc.open_file(
            memory_map_file(f"{folder}/{window}-{part}.arrow")
        ).get_batch(0)
        columns = {name: batch[name].values for name in batch.schema.names}
        self._words = columns.pop("words")
        self.item_ids = columns.pop("item_ids")
        self._hashes = columns.pop("hashes").to_numpy()
        self.automaton = SuffixAutomaton(
            {name: values.to_numpy() for name, values in columns.items()}
        )

    def symbols(self, words: pa.Array, hashes: np.ndarray) -> list[int]:
        """Map words to this part's symbol IDs, using -1 for out-of-vocabulary words."""
        indices = np.minimum(
            np.searchsorted(self._hashes, hashes), len(self._hashes) - 1
        )
        return np.where(
            pc.equal(self._words.take(indices), words), indices, -1
        ).tolist()


class BenchmarkScanner:
    """Scans batches of texts for matches in all index parts. `parts` maps each window length to its part IDs."""

    def __init__(self, folder: str, parts: dict[int, list[int]]):
        self._part = lru_cache(_MAX_OPEN_PARTS)(partial(_IndexPart, folder))
        self._lookups = []
        for window, part_ids in parts.items():
            for group in batched(part_ids, _MAX_PARTS_PER_LOOKUP):
                slot_masks = np.zeros(
                    2**_SLOT_BITS, np.min_scalar_type(2 ** len(group) - 1)
                )
                for bit, part in enumerate(group):
                    bitmap = np.frombuffer(
                        memory_map_file(f"{folder}/{window}-{part}.bits"), np.uint8
                    )
                    slot_masks[np.unpackbits(bitmap).view(bool)] |= 1 << bit
                self._lookups.append((window, group, slot_masks))

    def _stretches(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[_IndexPart, np.ndarray, np.ndarray]]:
        """Yield each part with the starts and sizes of the candidate word ranges that pass its bitmap prefilter."""
        slots = {
            size: _slots(hashes, size)
            for size in {min(window, _GRAM_WORDS) for window, *_ in self._lookups}
        }
        for window, group, slot_masks in self._lookups:
            ngram_masks = slot_masks[slots[min(window, _GRAM_WORDS)]]
            starts = np.flatnonzero(ngram_masks)
            part_masks = ngram_masks[starts]
            for offset in range(1, window - _GRAM_WORDS + 1):
                part_masks &= ngram_masks.take(starts + offset, mode="clip")
                starts = starts[part_masks > 0]
                part_masks = part_masks[part_masks > 0]
            text_ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
            part_masks[starts + window > text_ends] = 0
            for bit, part in enumerate(group):
                if len(hits := np.flatnonzero(part_masks & (1 << bit))):
                    gaps = np.flatnonzero(
                        (np.diff(starts[hits]) >= window)
                        | (np.diff(text_ends[hits]) > 0)
                    )
                    first_starts = starts[hits[np.append(0, gaps + 1)]]
                    last_starts = starts[hits[np.append(gaps, -1)]]
                    yield self._part(
                        window, part
                    ), first_starts, last_starts + window - first_starts

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return `n_words`, `longest_match`, `item_ids` and `spans` (contiguous matched word ranges) for each text."""
        words = ALPHANUMERIC_SPLITTER.split(texts)
        encoded = words.values.dictionary_encode()
        hashes = hash_words(encoded.dictionary)[encoded.indices.to_numpy()]
        is_matched = np.zeros(len(hashes), bool)
        longest = [0] * len(texts)
        item_ids = [set() for _ in range(len(texts))]
        for part, range_starts, sizes in self._stretches(words, hashes):
            positions = concat_ranges(range_starts, sizes)
            rows = np.searchsorted(words.bounds, range_starts, "right") - 1
            symbols = part.symbols(words.values.take(positions), hashes[positions])
            match_refs_by_row = defaultdict(set)
            for offset, row, bounds in zip(
                range_starts.tolist(), rows.tolist(), pairwise(sizes_to_offsets(sizes))
            ):
                for start, end, length, match_ref in part.automaton.matches(
                    symbols[slice(*bounds)]
                ):
                    is_matched[offset + start : offset + end] = True
                    longest[row] = max(longest[row], length)
                    match_refs_by_row[row].add(match_ref)
            for row, match_refs in match_refs_by_row.items():
                item_indices = {
                    item
                    for match_ref in match_refs
                    for item in part.automaton.items_of(match_ref)
                }
                item_ids[row].update(
                    part.item_ids.take(list(item_indices)).drop_null().to_pylist()
                )
        columns = {
            "n_words": pa.array(np.diff(words.bounds)),
            "longest_match": pa.array(longest, pa.int64()),
            "item_ids": pa.array(map(sorted, item_ids), pa.list_(pa.string())),
            "spans": _build_match_spans(words, is_matched),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _build_match_spans(words: Words, is_matched: np.ndarray) -> pa.ListArray:
    continues_span = np.zeros(len(is_matched) + 1, bool)
    continues_span[1:-1] = is_matched[1:] & is_matched[:-1]
    continues_span[words.bounds] = False
    first = np.flatnonzero(is_matched & ~continues_span[:-1])
    last = np.flatnonzero(is_matched & ~continues_span[1:])
    rows = np.searchsorted(words.bounds, first, "right") - 1
    word_offset = words.bounds[rows]
    byte_offset = words.text_starts[rows]
    fields = (
        first - word_offset,
        last + 1 - word_offset,
        words.starts[first] - byte_offset,
        words.ends[last] - byte_offset,
    )
    spans = pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in fields], SPAN_FIELDS
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first, words.bounds).astype(np.int32), spans
    )


@dataclass(frozen=True)
class BenchmarkIndex:
    """An index on shared storage: the `folder` holding its automata, and the IDs of its `parts` by window length."""

    folder: str
    parts: dict[int, list[int]]

    @classmethod
    def build(
        cls, benchmark_df: DataFrame, limits: MatchLimits, part_bytes: int = PART_BYTES
    ) -> "BenchmarkIndex":
        """Index the `text` of each `item_id`. Only part metadata is collected to the driver."""
        spark = benchmark_df.sparkSession
        folder = qualify_path(spark, scratch_folder(spark, "automata"))
        parts = {}
        items_df = benchmark_df.select(
            make_valid_utf8(col("item_id").cast("STRING")), sanitize_utf8("text")
        )
        n_words = regexp_count("text", lit(ALPHANUMERIC_SPLITTER.word_pattern))
        items_df = (
            items_df.toDF("item_id", "text")
            .filter(n_words > 0)
            .distinct()
            .withColumn("window", limits.window(n_words))
        )
        items_df = materialise_step(items_df, "items")
        n_bytes = F.sum(octet_length(concat_ws(" ", "item_id", "text")))
        n_parts = lit(1)
        for window, total_bytes in items_df.groupBy("window").agg(n_bytes).collect():
            n_parts = when(
                col("window") == window, math.ceil(total_bytes / part_bytes)
            ).otherwise(n_parts)
        bucketed_df = items_df.withColumn(
            "part", pmod(xxhash64("item_id", "text"), n_parts)
        )
        grouped = bucketed_df.repartition(
            get_shuffle_partitions(spark), "window", "part"
        ).groupBy("window", "part")
        written_df = grouped.applyInArrow(
            lambda items: _write_part(items, folder), "window BIGINT, part BIGINT"
        )
        for window, part in sorted(written_df.collect()):
            parts.setdefault(window, []).append(part)
        return cls(folder, parts)
