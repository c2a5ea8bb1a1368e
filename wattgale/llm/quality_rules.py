"""Line-level quality filtering: remove non-prose lines, then flag documents that lost too much text.

All logic uses row-level column expressions, so the job is a single scan with no Python UDFs or shuffles.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wattgale.llm.frames import let, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Matches sentence-ending punctuation anywhere in a line, or trailing punctuation that continues onto the next line.
_SENTENCE_PUNCTUATION_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？।؟]|[,;:]\s*$"""
_NOISE_CHAR_PATTERN = r"[#*$%&<>^~{}!?]"
_MENU_SEPARATOR_PATTERN = r"[|•·›»>]"
_POSITION_BITS = 31

# Common phrases in website notices, in lowercase.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "share this article",
    "sign up for our",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality checks.

    Line rules are evaluated in order, and the first match is reported as the failure:

    - navigation: two or more separators split the line into entries averaging at most `max_menu_entry_chars`;
    - boilerplate: the line is at most `max_notice_chars` long and contains one of `phrases`;
    - punctuation: the line has no sentence punctuation, or has at least `min_noise_marks` noise characters (such as
      `#` or `!`) that make up more than `max_noise_share` of its length.
    """

    max_menu_entry_chars: int = 25
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    min_noise_marks: int = 4
    max_noise_share: float = 0.1
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def _index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to `count`, exclusive of `count`."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("ARRAY<INT>")
    )


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def filter_adjacent_equal(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda x, i: key(x).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return let(sort_array(items), filter_adjacent_equal)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is packed into an integer with its hash in the high bits and its position in the low bits. Sorting
    these rules out most trigrams, so only the remaining candidates are compared as strings.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return shiftleft(xxhash64(*trigram_at(start)), _POSITION_BITS) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("INT")
        return struct(
            concat_ws(" ", *trigram_at(start)).alias("words"), start.alias("start")
        )

    packed_trigrams = transform(_index_range(size(words) - 2), pack_trigram)
    candidates = _filter_duplicates(
        packed_trigrams, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = _filter_duplicates(
        transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )
    positions = flatten(
        transform(duplicates["start"], lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(positions))


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes. Blank lines always pass."""
    n_chars = length(line)
    is_menu = let(
        regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)),
        lambda n_separators: (n_separators >= 2)
        & (n_chars / (n_separators + 1) <= rules.max_menu_entry_chars),
    )
    has_phrase = (
        lower(line).rlike("|".join(map(re.escape, rules.phrases)))
        if rules.phrases
        else lit(False)
    )
    noise_limit = greatest(
        lit(rules.min_noise_marks - 1), n_chars * rules.max_noise_share
    )
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu & ~line.contains("«"), "navigation")
        .when((n_chars <= rules.max_notice_chars) & has_phrase, "boilerplate")
        .when(
            ~line.rlike(_SENTENCE_PUNCTUATION_PATTERN)
            | (regexp_count(line, lit(_NOISE_CHAR_PATTERN)) > noise_limit),
            "punctuation",
        )
    )


def _compute_text_metrics(text: Column, words: Column, lines: Column) -> Column:
    """Return a struct of quality counts and cleaned text, given a text's words and per-line rule results."""
    non_blank_lines = F.filter(lines["line"], lambda line: line.rlike(WORD_PATTERN))

    def count_failed_lines(rule: str) -> Column:
        return size(F.filter(lines["failed"], lambda failed_rule: failed_rule == rule))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_trigram_words(words),
        **{
            f"n_{rule}_lines": count_failed_lines(rule)
            for rule in ("navigation", "boilerplate", "punctuation")
        },
    }
    valid_lines = F.filter(lines, lambda line: line["failed"].isNull())["line"]
    return struct(
        *(count.cast("BIGINT").alias(name) for name, count in counts.items()),
        concat_ws("\n", valid_lines).alias("clean_text"),
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Clean each text line by line and flag whether the document passes the quality checks.

    Adds metrics for the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line), `n_repeat_words` (words in repeated trigrams) and `base_failed` (too few words or too
    much repetition). Also adds the cleaning results: the number of lines removed by each rule, `clean_text`,
    `lost_share` (fraction of characters removed) and `kept`, which is true when the base checks pass and `lost_share`
    is at most `max_lost_share`.

    Null text is treated as empty: its counts are 0, `clean_text` is empty and `kept` is false. Long texts are not
    truncated. Rows are evaluated independently, so duplicate rows get identical results and empty input produces empty
    output. A value exactly at a threshold passes. Existing columns with the same name as an output are overwritten.
    """
    text = coalesce(col(text_col), lit(""))
    line_results = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("failed")
        ),
    )
    metrics_array = transform(
        array(regexp_extract_all(text, lit(WORD_PATTERN), 0)),
        lambda words: let(
            line_results, lambda lines: _compute_text_metrics(text, words, lines)
        ),
    )

    def add_lost_share(metrics: Column) -> Column:
        lost_share = try_divide(
            length(text) - length(metrics["clean_text"]), length(text)
        )
        return metrics.withField("lost_share", coalesce(lost_share, lit(0.0)))

    # Exploding a single-element array stops the optimiser from inlining the whole expression into downstream filters.
    metrics_df = with_struct_fields(
        docs, explode(transform(metrics_array, add_lost_share))
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("lost_share") <= rules.max_lost_share),
        }
    )
