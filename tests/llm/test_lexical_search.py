import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    make_benchmark_df,
    run_corpus_sql,
    documents,
    generate_prose,
)
from tests.support import assert_same_rows, collect_sorted
from wattgale.llm import queries, sql
from wattgale.llm.lexical_search import Bm25, IndexLayout, LexicalIndex, rank_documents
from wattgale.llm.posting_blocks import MAX_IMPACT, SUMMARY_CELLS, Shard, ShardSearcher

SMALL_LAYOUT = IndexLayout(shard_postings=8000, block_size=4)


def brute_force_bm25(
    docs: list[tuple], items: list[tuple], k: int = 10, k1: int = 8, b: int = 90
) -> list[tuple]:
    doc_term_freqs = [
        (doc_id, Counter(words))
        for doc_id, text in docs
        if (words := alphanumeric_words(text))
    ]
    n_docs = len(doc_term_freqs)
    total_length = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)

    def score(terms: set[bytes], tf: Counter) -> int:
        length_norm = 100 - b + b * tf.total() * n_docs // total_length
        idfs = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms & tf.keys()
        }
        return sum(
            idf * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term, idf in idfs.items()
        )

    rows = []
    for item_id, text in items:
        scored = sorted(
            (-score(set(alphanumeric_words(text)), tf), doc_id is None, doc_id)
            for doc_id, tf in doc_term_freqs
        )
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scored[:k], 1)
            if neg_score
        ]
    return rows


def build_shard(vectors: np.ndarray, block_size: int) -> Shard:
    docs, terms = np.nonzero(vectors)
    return Shard.build(docs, terms, vectors[docs, terms], block_size)


@pytest.mark.parametrize(
    ("n_terms", "block_size"), [(12, 1), (60, 5), (2 * SUMMARY_CELLS, 3)]
)
def test_shard_search_returns_exact_top_k_for_any_min_score(n_terms, block_size):
    rng = np.random.default_rng(n_terms)
    impacts = rng.choice([1, 3922, 3923, 400_000, MAX_IMPACT], (300, n_terms))
    vectors = impacts * (rng.random(impacts.shape) <= np.arange(1, n_terms + 1) ** -0.5)
    searcher = ShardSearcher(build_shard(vectors, block_size), 5)
    for _ in range(200):
        terms = rng.choice(n_terms + 2, rng.integers(1, 12), replace=False)
        weights = rng.integers(0, 4, len(terms))
        scores = np.pad(vectors, [(0, 0), (0, 2)])[:, terms] @ weights
        min_score = max(rng.choice(np.sort(scores)[-20:]) * rng.integers(2), 1)
        top_docs = [
            doc
            for doc in np.argsort(-scores, kind="stable")[:5]
            if scores[doc] >= min_score
        ]
        assert [
            array.tolist() for array in searcher.best(terms, weights, min_score)
        ] == [top_docs, scores[top_docs].tolist()]
        candidate_docs, candidate_scores = searcher.guess(terms, weights, min_score)
        assert candidate_scores.tolist() == scores[candidate_docs].tolist() and len(
            set(candidate_docs)
        ) == len(candidate_docs)


def test_similar_documents_share_blocks_and_other_blocks_are_pruned(monkeypatch):
    # The first 800 documents contain term 0 plus the five terms of a topic picked at random from eight. The remaining
    # documents give the topic terms a higher document frequency than term 0.
    topics = np.append(
        np.random.default_rng(0).integers(8, size=800), np.repeat(np.arange(8), 800)
    )
    topic_terms = np.repeat(np.eye(8, dtype=int)[topics], 5, axis=1)
    vectors = 500_000 * np.column_stack([np.arange(len(topics)) < 800, topic_terms])
    searcher = ShardSearcher(build_shard(vectors, 16), 10)
    scored_docs = []
    original_scores = searcher.scores
    monkeypatch.setattr(
        searcher,
        "scores",
        lambda docs: scored_docs.extend(docs) or original_scores(docs),
    )
    docs, _ = searcher.best(np.array([0, 1]), np.array([1, 1]), floor=1_000_000)
    expected = np.flatnonzero(topics[:800] == 0).tolist()
    assert docs.tolist() == expected[:10] and sorted(scored_docs) == expected


def test_multi_shard_search_with_many_duplicates_matches_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        *(generate_prose(seed, 3 + seed % 90) for seed in range(400)),
    ]
    texts += [generate_prose(999, 40)] * 200
    random.Random(0).shuffle(texts)
    docs = list(enumerate(texts))
    query_texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(999, 12),
        "ta",
        "TA ta ri",
        *(generate_prose(-seed, seed) for seed in range(40)),
    ]
    items = list(enumerate(query_texts))
    result = rank_documents(
        documents(spark, docs), make_benchmark_df(spark, items), layout=SMALL_LAYOUT
    )
    assert collect_sorted(result) == brute_force_bm25(docs, items)


def test_saved_full_vocabulary_index_serves_batched_queries(spark, tmp_path):
    docs = [(seed, generate_prose(seed, 50)) for seed in range(150)]
    items = [(seed, generate_prose(-seed, 8) + " unknown") for seed in range(12)]
    LexicalIndex.build(
        documents(spark, docs), scoring=Bm25(12, 75), layout=SMALL_LAYOUT
    ).save(str(tmp_path))
    index = LexicalIndex.open(spark, str(tmp_path))
    assert index.shards.count() > 1
    assert collect_sorted(
        index.search(make_benchmark_df(spark, items), k=3, batch_terms=40)
    ) == brute_force_bm25(docs, items, 3, 12, 75)
    with pytest.raises(ValueError, match="not built for the term 'unknown'"):
        replace(index, has_all_terms=False).search(
            make_benchmark_df(spark, [(0, "ta unknown")])
        )


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (None, "red fox"),
        (5, "red fox"),
        (5, "red fox"),
        (2**62 + 1, "hen"),
        (3, None),
        (4, "?"),
    ]
    colliding_columns = dict.fromkeys(
        ["term", "score", "rank", "row_id", "query"], lit("old")
    )
    docs = documents(spark, rows).withColumns(colliding_columns)
    items = make_benchmark_df(
        spark, [(None, "Hen"), (1, "red"), (1, "red"), (1, "fox"), (2, None)]
    ).withColumns(colliding_columns)
    assert collect_sorted(rank_documents(docs, items)) == brute_force_bm25(
        rows, [(None, "hen"), (1, "red fox")]
    )
    assert (
        rank_documents(docs.limit(0), items).isEmpty()
        and rank_documents(docs, items.limit(0)).isEmpty()
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.lexical_search(spark, data_dir).toArrow(),
        run_corpus_sql(sql.BEST_MATCHES, data_dir),
    )
