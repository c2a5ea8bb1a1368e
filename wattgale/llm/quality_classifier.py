"""A learned quality score that is a short list of readable rules over text statistics.

Only the statistics of a bounded labelled sample reach the fitting code. The fitted rules are compiled into one column
expression, so scoring a corpus is a single scan without Python or a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from wattgale.llm.frames import uniform, unique_column_name
from wattgale.llm.quality_rules import SYMBOL_PATTERN, WORD_PATTERN
from wattgale.llm.rule_ensemble import Condition, Path, fit_rules


def _safe_ratio(part: Column, whole: Column) -> Column:
    return part / greatest(whole, lit(1))


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _distinct_ratio(items: Column) -> Column:
    return _safe_ratio(size(array_distinct(items)), size(items))


def _distinct_ratio_in_context(
    words: Column, context: Callable[[Column], list[Column]]
) -> Column:
    """The share of words that are distinct once some context of their position is added to them."""
    keys = transform(words, lambda word, position: xxhash64(word, *context(position)))
    return _safe_ratio(size(array_distinct(keys)), size(words))


# Each statistic from a text, its words and its non-empty lines. All are 0 for the empty text. Distinct words are
# counted within stretches of a hundred, because over a whole text their share falls with its length.
STATISTICS = {
    "words": lambda text, words, lines: size(words),
    "chars_per_word": lambda text, words, lines: _safe_ratio(length(text), size(words)),
    "words_per_line": lambda text, words, lines: _safe_ratio(size(words), size(lines)),
    "symbols_per_word": lambda text, words, lines: _safe_ratio(
        _count_matches(text, SYMBOL_PATTERN), size(words)
    ),
    "capitals_per_word": lambda text, words, lines: _safe_ratio(
        _count_matches(text, r"\p{Lu}"), size(words)
    ),
    "digits_per_word": lambda text, words, lines: _safe_ratio(
        _count_matches(text, "[0-9]"), size(words)
    ),
    "exclamations_per_word": lambda text, words, lines: _safe_ratio(
        _count_matches(text, "[!?]"), size(words)
    ),
    "stops_per_word": lambda text, words, lines: _safe_ratio(
        _count_matches(text, r"[.。](?!\S)"), size(words)
    ),
    "distinct_word_share": lambda text, words, lines: _distinct_ratio_in_context(
        words, lambda at: [floor(at / 100)]
    ),
    "distinct_triple_share": lambda text, words, lines: _distinct_ratio_in_context(
        words, lambda at: [get(words, at + 1), get(words, at + 2)]
    ),
    "distinct_line_share": lambda text, words, lines: _distinct_ratio(lines),
}


@dataclass(frozen=True)
class TrainingConfig:
    """At most `max_rows` labelled documents are used. A greater lasso `penalty` leaves fewer rules."""

    max_rows: int = 20_000
    n_trees: int = 40
    max_depth: int = 3
    penalty: float = 0.001
    seed: int = 0


def _with_statistics(
    docs: DataFrame, name: str, text_col: str, statistics: list[str]
) -> DataFrame:
    """Add a struct of some statistics. Exploding a one-element array has it computed once, whatever uses it later."""
    text = coalesce(text_col, lit(""))
    words, lines = (
        regexp_extract_all(text, lit(pattern), 0)
        for pattern in (WORD_PATTERN, r"[^\n]+")
    )

    def measured(split: Column) -> Column:
        values = (
            STATISTICS[one](text, split["words"], split["lines"])
            .cast("DOUBLE")
            .alias(one)
            for one in statistics
        )
        return struct(*values)

    split = struct(words.alias("words"), lines.alias("lines"))
    return docs.withColumn(name, explode(transform(array(split), measured)))


@dataclass(frozen=True)
class QualityModel:
    """The log odds of good quality: an intercept, plus the weight of every rule whose conditions all hold."""

    intercept: float
    rules: tuple[tuple[Path, float], ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
    ) -> "QualityModel":
        """Learn from the documents that `labels` marks 1 (good) or 0. Ids only decide which are sampled.

        Other and null labels, null ids and labels without a document are ignored. Repeated labels count once, and a
        document with both labels counts for both. With one class or none, the model is a constant. The same rows give
        the same model, in any order.
        """
        marked = labels.select(id_col, col(label_col).cast("DOUBLE")).toDF(
            "doc_id", "label"
        )
        marked = marked.filter("doc_id IS NOT NULL AND label IN (0, 1)").distinct()
        turn = uniform("doc_id", lit(training.seed))
        # Thinning out first keeps the number of rows that meet in one task independent of the number of labels.
        likely = marked.filter(turn * marked.count() < 2 * training.max_rows)
        chosen = broadcast(likely.orderBy(turn, "label").limit(training.max_rows))
        texts = (
            docs.select(id_col, text_col).toDF("doc_id", "text").join(chosen, "doc_id")
        )
        rows = _with_statistics(texts, "measured", "text", list(STATISTICS)).select(
            "doc_id", "label", "measured.*"
        )
        sample = (
            rows.orderBy(turn, "label", *STATISTICS).limit(training.max_rows).toArrow()
        )
        features = np.column_stack([sample[name].to_numpy() for name in STATISTICS])
        intercept, rules = fit_rules(
            features,
            sample["label"].to_numpy(),
            training.n_trees,
            training.max_depth,
            training.penalty,
            training.seed,
        )
        return cls(intercept, tuple(rules))

    def __str__(self) -> str:
        def spelled(step: Condition) -> str:
            return f"{list(STATISTICS)[step.feature]} {'>' if step.is_above else '<='} {step.threshold:.4g}"

        rules = (
            f"{weight:+.3f} if {' and '.join(map(spelled, path))}"
            for path, weight in self.rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `score`, the chance of good quality, and `predicted`, which is 1 from a score of exactly 0.5 up.

        Only the statistics that some rule needs are computed, always over the whole text. A null text is scored as the
        empty one. Rows are scored alone, so repeated rows get equal scores and an empty table stays empty. Input
        columns with the name of an output are replaced.
        """
        name = unique_column_name(docs, "_statistics")
        names = list(STATISTICS)
        needed = sorted(
            {names[step.feature] for path, _ in self.rules for step in path}
        )

        def holds(step: Condition) -> Column:
            value = col(name)[names[step.feature]]
            return value > step.threshold if step.is_above else value <= step.threshold

        terms = (
            when(reduce(and_, map(holds, path)), weight).otherwise(0.0)
            for path, weight in self.rules
        )
        score = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        scored = (
            _with_statistics(docs, name, text_col, needed) if needed else docs
        ).withColumn("score", score)
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("INT")).drop(
            name
        )
