import hashlib
import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    make_benchmark_df,
    documents,
    generate_prose,
    setting,
    read_sample_table,
)
from tests.support import make_df, collect_sorted
from wattgale.llm import queries
from wattgale.llm.importance import (
    SamplingConfig,
    NgramFeatures,
    gumbel_noise,
    resample,
)
from wattgale.llm.ngram_buckets import ngram_buckets
from wattgale.llm.top_ranks import find_kth_smallest_key, with_top_ranks
from wattgale.llm.words import ALPHANUMERIC_SPLITTER
from wattgale.sources.storage import materialise

OUTPUT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def reference_buckets(text: str | None, features: NgramFeatures) -> list[int]:
    words = alphanumeric_words(text)
    ngrams = (
        words[i : i + n]
        for n in range(1, features.max_order + 1)
        for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % features.n_buckets for ngram in ngrams]


def brute_force_resample(
    docs: list[tuple],
    target: list[str],
    config: SamplingConfig = SamplingConfig(),
    features: NgramFeatures = NgramFeatures(),
) -> list:
    doc_buckets = {doc_id: reference_buckets(text, features) for doc_id, text in docs}
    source_counts = Counter(
        bucket for buckets in doc_buckets.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket for text in target for bucket in reference_buckets(text, features)
    )
    source_total = source_counts.total() + features.n_buckets
    target_total = target_counts.total() + features.n_buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * source_total
                / ((source_counts[bucket] + 1) * target_total)
            )
        )
        for bucket in source_counts
    }
    weights = {
        doc_id: sum(map(log_ratios.get, buckets))
        for doc_id, buckets in doc_buckets.items()
    }

    def score(doc_id: int) -> int:
        id_hash = int(
            hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()[:8], 16
        )
        return weights[doc_id] + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )

    eligible_ids = (
        doc_id
        for doc_id, text in docs
        if len(alphanumeric_words(text)) >= config.min_words
    )
    candidates = sorted((-score(doc_id), doc_id) for doc_id in eligible_ids)
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(
            candidates[: len(candidates) * config.percent // 100], 1
        )
    }
    return sorted(
        (
            doc_id,
            len(doc_buckets[doc_id]),
            weights[doc_id],
            score(doc_id),
            ranks.get(doc_id),
        )
        for doc_id in doc_buckets
    )


@given(
    st.lists(
        st.text("aB é1_\n日", max_size=30) | st.just("x" * 300 + " y"),
        min_size=1,
        max_size=4,
    )
)
def test_buckets_match_crc32_of_joined_ngrams(texts):
    features = NgramFeatures(4, 1009)
    words = ALPHANUMERIC_SPLITTER.split(pa.array(texts))
    buckets_by_order = list(
        ngram_buckets(words, features.max_order, features.n_buckets)
    )
    for text, start, stop in zip(texts, words.bounds, words.bounds[1:]):
        actual = [
            bucket
            for buckets in buckets_by_order
            for bucket in buckets[start:stop].tolist()
            if bucket != 1009
        ]
        assert actual == reference_buckets(text, features)


@pytest.mark.parametrize("halvings", [1, 4])
def test_bisection_finds_any_order_statistic(spark, halvings):
    keys = [-20, -3, 0, 0, 0, 1, 17, 17, 40]
    df = make_df(spark, "n BIGINT", [(key,) for key in keys]).coalesce(1)
    for k in (1, 4, 6, 9):
        assert find_kth_smallest_key(df, col("n"), k, halvings) == (
            keys[k - 1],
            keys.index(keys[k - 1]),
        )


@pytest.mark.parametrize("k", [0, 1, 700, 1500])
def test_top_ranks_with_many_ties_on_score_and_id(spark, k):
    rng = random.Random(1)
    pairs = [
        (rng.randrange(-5, 6), rng.choice([None, rng.randrange(-9999, 9999)]))
        for _ in range(1000)
    ]
    pairs += [(0, 7)] * 500
    scores_df = materialise(
        make_df(spark, "score BIGINT, doc_id BIGINT", pairs).withColumn(
            "_place", lit("mine")
        ),
        "scores",
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        ranked_df = with_top_ranks(scores_df, k)
    sorted_pairs = sorted(pairs, key=lambda pair: (-pair[0], pair[1] is None, pair[1]))
    expected = [
        (*pair, "mine", rank if rank <= k else None)
        for rank, pair in enumerate(sorted_pairs, 1)
    ]
    assert Counter(collect_sorted(ranked_df)) == Counter(expected)


def test_resample_matches_brute_force_and_prefers_texts_similar_to_target(spark):
    similar_texts = [generate_prose(seed, 60, "ba ko zu ni") for seed in range(30)]
    texts = [
        *similar_texts,
        *EDGE_CASE_TEXTS,
        generate_prose(0, 100_000),
        *(generate_prose(seed, seed % 70) for seed in range(200)),
    ]
    target = [generate_prose(seed, 300, "ba ko zu ni") for seed in range(100, 110)] + [
        None,
        "",
    ]
    config = SamplingConfig(percent=10, min_words=5, seed=7)
    features = NgramFeatures(2, 5000)
    target_df = make_benchmark_df(spark, list(enumerate(target)))
    result = resample(
        documents(spark, texts), target_df, config, features, keep_text=True
    )
    assert collect_sorted(result, *OUTPUT_COLUMNS) == brute_force_resample(
        list(enumerate(texts)), target, config, features
    )
    sampled_texts = {
        text for (text,) in collect_sorted(result.filter("rank IS NOT NULL"), "text")
    }
    assert len(sampled_texts) > 20 and sampled_texts <= set(similar_texts)


def test_gumbel_max_samples_in_proportion_to_weights(spark):
    noise = gumbel_noise(col("id") * 2, 42), gumbel_noise(col("id") * 2 + 1, 42)
    higher_weight_selected = (noise[0] + round(1000 * math.log(3)) > noise[1]).cast(
        "INT"
    )
    assert spark.range(40_000).agg(avg(higher_weight_selected)).first()[
        0
    ] == pytest.approx(0.75, abs=0.01)


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "c d"), (2, None)])
    docs = docs.withColumns(dict.fromkeys(["rank", "score", "key"], lit("old")))
    target_df = make_benchmark_df(spark, [(0, "a b")])
    result = resample(docs, target_df, SamplingConfig(percent=100, min_words=1))
    assert sorted(result.columns) == sorted([*OUTPUT_COLUMNS, "n_words", "key"])
    assert collect_sorted(result, "doc_id", "n_features", "score IS NULL", "key") == [
        (None, 3, False, "old"),
        *[(1, 3, False, "old")] * 2,
        (2, 0, False, "old"),
    ]
    assert collect_sorted(result, "rank") == [(None,), (1,), (2,), (3,)]
    assert collect_sorted(resample(docs, target_df.limit(0)), "rank") == [(None,)] * 4
    assert resample(docs.limit(0), target_df).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_sample_table(data_dir, "documents")
    ]
    target = [row["text"] for row in read_sample_table(data_dir, "benchmark")]
    assert collect_sorted(
        queries.importance_sample(spark, data_dir)
    ) == brute_force_resample(docs, target)
