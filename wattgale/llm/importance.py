"""Sample documents that resemble a target corpus using importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's weight is its log-likelihood ratio between the
two. Taking the top weights after adding Gumbel noise samples without replacement in proportion to the likelihood
ratios. Weights are fixed-point integers (thousandths), so results do not depend on summation order. The corpus is
scanned twice and never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    lit,
    ln,
    sha2,
    substring,
)

from wattgale.llm.frames import materialise_step, with_struct_fields
from wattgale.llm.ngram_buckets import ngram_buckets
from wattgale.llm.tasks import (
    map_texts,
    sizes_to_offsets,
    sanitize_utf8,
    iter_batch_slices,
)
from wattgale.llm.top_ranks import with_top_ranks
from wattgale.llm.words import ALPHANUMERIC_SPLITTER

MAX_BUCKETS = 2**22

_SCALE = 1000


@dataclass(frozen=True)
class NgramFeatures:
    """Word n-grams of length 1 to `max_order`, hashed into `n_buckets` buckets.

    Words are sequences of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    max_order: int = 3
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.max_order < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"max_order must be at least 1, and n_buckets from 1 to {MAX_BUCKETS}"
            )

    def histogram(self, docs: DataFrame, text_col: str = "text") -> np.ndarray:
        """Count the features in each bucket across all texts, pre-aggregating per partition before the shuffle."""
        max_order = self.max_order
        n_buckets = self.n_buckets

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_buckets + 1, np.int64)
            for texts in (
                batch["text"][chunk]
                for batch in batches
                for chunk in iter_batch_slices(batch["text"])
            ):
                for buckets in ngram_buckets(
                    ALPHANUMERIC_SPLITTER.split(texts), max_order, n_buckets
                ):
                    counts += np.bincount(buckets, minlength=len(counts))
            nonzero_buckets = np.flatnonzero(counts[:n_buckets])
            yield pa.record_batch(
                {"bucket": nonzero_buckets, "n": counts[nonzero_buckets]}
            )

        partial_counts = docs.select(sanitize_utf8(text_col).alias("text")).mapInArrow(
            count_partition, "bucket BIGINT, n BIGINT"
        )
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        histogram = np.zeros(n_buckets, np.int64)
        histogram[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        return histogram


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weight model. `gains` holds each bucket's target-to-corpus log probability ratio, in thousandths."""

    features: NgramFeatures
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        features: NgramFeatures = NgramFeatures(),
        text_col: str = "text",
    ) -> "ImportanceModel":
        """Fit the model from the feature counts of both DataFrames, with add-one smoothing. Either may be empty."""
        corpus_counts, target_counts = (
            features.histogram(df, text_col) + 1.0 for df in (docs, target)
        )
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return cls(features, np.floor(_SCALE * np.log(ratios)).astype(np.int64))

    def weigh(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `n_words`, `n_features` and `weight` (the sum of the features' log ratios). All are 0 for null text."""
        max_order = self.features.max_order
        n_buckets = self.features.n_buckets
        log_ratios = np.append(self.gains, 0)

        def compute_weights(texts: pa.Array) -> pa.StructArray:
            words = ALPHANUMERIC_SPLITTER.split(texts)
            n_words = np.diff(words.bounds)
            n_features = sum(
                np.maximum(n_words - order, 0) for order in range(max_order)
            )
            word_weights = sum(
                log_ratios[buckets]
                for buckets in ngram_buckets(words, max_order, n_buckets)
            )
            columns = [
                n_words,
                n_features,
                np.diff(sizes_to_offsets(word_weights)[words.bounds]),
            ]
            return pa.StructArray.from_arrays(
                columns, ["n_words", "n_features", "weight"]
            )

        return_type = "STRUCT<n_words: BIGINT, n_features: BIGINT, weight: BIGINT>"
        return with_struct_fields(
            docs, map_texts(col(text_col), compute_weights, return_type)
        )


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Return Gumbel noise in thousandths, derived from the SHA-256 of `<seed>:<id>` so retries are deterministic."""
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(doc_id.cast("STRING"), lit(""))), 256
    )
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("BIGINT") + 0.5) / 2.0**32
    return floor(-_SCALE * ln(-ln(uniform)))


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling `percent`% (rounded down) of the documents with at least `min_words` words."""

    percent: int = 5
    min_words: int = 20
    seed: int = 42

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must be from 0 to 100")


def resample(
    docs: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    features: NgramFeatures = NgramFeatures(),
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """Return all documents with `n_words`, `n_features`, `weight`, `score` (with noise) and `rank` (null if unsampled).

    The other columns are materialised with the scores, but the text column only if `keep_text` is set. To get just the
    sample, use `resample(..., keep_text=True).where("rank IS NOT NULL")`.

    Null or empty text has no features and a weight of 0. Long texts are not truncated. Ties are broken by ascending
    id, nulls last, and a null id is hashed as an empty string for the noise. Neither input is deduplicated, and
    duplicate documents get consecutive ranks. An empty corpus returns no rows, and an empty target is treated as a
    uniform distribution. Existing columns with the same name as an output column are overwritten.
    """
    weighted = ImportanceModel.fit(docs, target, features, text_col).weigh(
        docs, text_col
    )
    scored = weighted.withColumn(
        "score", col("weight") + gumbel_noise(col(id_col), config.seed)
    )
    scored = materialise_step(scored if keep_text else scored.drop(text_col), "scores")
    eligible = scored.filter(f"n_words >= {config.min_words}")
    too_short = scored.filter(f"n_words < {config.min_words}")
    ranked = with_top_ranks(
        eligible, eligible.count() * config.percent // 100, id_col=id_col
    )
    return ranked.union(with_top_ranks(too_short, 0))
