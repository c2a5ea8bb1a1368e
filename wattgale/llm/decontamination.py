"""Detect and remove benchmark passages from training documents.

`benchmark_index` builds generalised suffix automata from the normalised items, once, on the executors. Documents are
then streamed through the automata in a single scan with no shuffle, regardless of benchmark size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    col,
    concat_ws,
    length,
    lit,
    size,
    substring,
    when,
    zip_with,
)

from wattgale.llm.benchmark_index import (
    PART_BYTES,
    SPAN_FIELDS,
    BenchmarkIndex,
    MatchLimits,
    BenchmarkScanner,
)
from wattgale.llm.frames import let, with_struct_fields
from wattgale.llm.tasks import WorkerSingleton, map_texts, sanitize_utf8

_SPANS_TYPE = f"ARRAY<STRUCT<{', '.join(f'{name}: INT' for name in SPAN_FIELDS)}>>"
_FINDINGS_TYPE = f"STRUCT<n_words: BIGINT, longest_match: BIGINT, item_ids: ARRAY<STRING>, spans: {_SPANS_TYPE}>"


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the byte ranges in `spans` from the text. The spans must be sorted."""
    text_bytes = sanitize_utf8(text).cast("BINARY")
    starts = array_prepend(spans["end_byte"], 0)
    ends = array_append(spans["first_byte"], length(text_bytes))

    def extract_clean_segments(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("STRING"),
        )

    return when(
        size(spans) > 0, concat_ws("", let(text_bytes, extract_clean_segments))
    ).otherwise(text)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchLimits = MatchLimits(),
    text_col: str = "text",
    automaton_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find and remove the spans of each document that match the `text` of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case. Adds `n_words`,
    `spans` (merged, as word and byte offsets), `n_hit` (the number of words in the spans), `longest_match` (the longest
    run of words a span shares with a single item), `item_ids` (distinct and sorted, as strings) and `clean_text` (the
    text with the spans removed, or unchanged if there are none).

    Each automaton indexes about `automaton_bytes` of items, which bounds the memory needed to build it.

    Null text has no words and stays null, and long texts are scanned in full. Items without words match nothing, items
    with identical text are all reported, and items with a null id produce spans but are omitted from `item_ids`.
    Duplicate documents produce duplicate results. Either input may be empty. Output columns overwrite input columns of
    the same name.
    """
    index = BenchmarkIndex.build(benchmark, limits, automaton_bytes)
    text = col(text_col)
    scanner = WorkerSingleton(
        docs.sparkSession, BenchmarkScanner, index.folder, index.parts
    )
    scanned = with_struct_fields(
        docs, map_texts(text, lambda texts: scanner.get().scan(texts), _FINDINGS_TYPE)
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("BIGINT"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return scanned.withColumns(
        {"n_hit": n_hit, "clean_text": _remove_spans(text, col("spans"))}
    )
