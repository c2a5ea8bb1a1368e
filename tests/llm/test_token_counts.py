import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_physical_plan,
    generate_prose,
    read_sample_table,
)
from tests.support import collect_sorted
from wattgale.llm import queries
from wattgale.llm.token_counts import TokenCounter
from wattgale.llm.tokenizing import TokenizerFile, resolve_tokenizer_path

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def reference_token_counts(tokenizer_name: str, texts: list[str | None]) -> list[int]:
    texts = [text or "" for text in texts]
    if tokenizer_name == PIECES:
        return [
            len(ids)
            for ids in SentencePieceProcessor(
                model_file=resolve_tokenizer_path(tokenizer_name)
            ).encode(texts)
        ]
    return list(
        map(
            len,
            Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name)).encode_batch(
                texts, add_special_tokens=False
            ),
        )
    )


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
def test_counts_match_reference_tokenizer(spark, tmp_path, name):
    texts = [*EDGE_CASE_TEXTS, "two  words", "two words", generate_prose(0, 40_000)]
    result_df = TokenCounter(spark, resolve_tokenizer_path(name), str(tmp_path)).count(
        documents(spark, texts)
    )
    byte_lengths = [len((text or "").encode()) for text in texts]
    assert collect_sorted(result_df) == list(
        zip(range(len(texts)), byte_lengths, reference_token_counts(name, texts))
    )


def test_cache_appends_only_distinct_misses_and_serves_hits(spark, tmp_path):
    counter = TokenCounter(
        spark, resolve_tokenizer_path(WORDS), str(tmp_path / "cache")
    )
    counter.count(documents(spark, ["one two", "one two", " one\n\ttwo ", "three"]))
    assert collect_sorted(counter.cached(), "n_tokens") == [(1,), (2,)]

    # Offset the counts in a copy of the cache to distinguish cache hits from re-encoded texts.
    tokenizer_digest = TokenizerFile(resolve_tokenizer_path(WORDS)).version_digest()
    offset_counts_df = counter.cached().withColumn("n_tokens", col("n_tokens") + 100)
    offset_counts_df.union(offset_counts_df).write.parquet(
        str(tmp_path / "copy" / f"tokenizer_digest={tokenizer_digest}")
    )
    counter = TokenCounter(spark, resolve_tokenizer_path(WORDS), str(tmp_path / "copy"))
    new_docs_df = documents(spark, ["one  two", "four five six"])
    assert collect_sorted(counter.count(new_docs_df), "doc_id", "n_tokens") == [
        (0, 102),
        (1, 3),
    ]
    assert counter.cached().count() == 5

    byte_bpe_counter = TokenCounter(
        spark, resolve_tokenizer_path(BYTES), str(tmp_path / "copy")
    )
    assert collect_sorted(
        byte_bpe_counter.count(documents(spark, ["three"])), "n_tokens"
    ) == [(1,)]


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(
    spark, tmp_path
):
    counter = TokenCounter(spark, resolve_tokenizer_path(WORDS), str(tmp_path))
    assert counter.count(documents(spark, [])).isEmpty()
    docs_df = documents(spark, [(None, "a b"), (1, "c"), (1, "c"), (1, None)])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["n_tokens", "content_digest", "row_key"], lit("old"))
    )
    assert collect_sorted(counter.count(docs_df)) == [
        (None, 3, 2),
        (1, 0, 0),
        (1, 1, 1),
        (1, 1, 1),
    ]


def test_misses_are_broadcast_only_when_cache_is_warm(spark, tmp_path, monkeypatch):
    plans, original_append = [], TokenCounter._append
    monkeypatch.setattr(
        TokenCounter,
        "_append",
        lambda self, df: plans.append(get_physical_plan(df))
        or original_append(self, df),
    )
    counter = TokenCounter(spark, resolve_tokenizer_path(WORDS), str(tmp_path))
    for n_docs in (20, 21):
        counter.count(
            documents(spark, [generate_prose(seed, 10) for seed in range(n_docs)])
        )
    assert "ShuffledHashJoin" in plans[0] and "BroadcastHashJoin" in plans[1]


def test_query_counts_every_document(spark, data_dir):
    rows = read_sample_table(data_dir, "documents")
    actual_by_id = collect_by_id(queries.token_counts(spark, data_dir))
    assert len(actual_by_id) == len(rows)
    for row, count in zip(
        rows, reference_token_counts(WORDS, [row["text"] for row in rows])
    ):
        assert (
            actual_by_id[row["doc_id"]]["n_tokens"],
            actual_by_id[row["doc_id"]]["over_limit"],
        ) == (count, count > 2048)
