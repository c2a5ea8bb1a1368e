import json
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    read_sample_table,
)
from tests.support import make_df, collect_sorted
from wattgale.llm import queries
from wattgale.llm.bpe import BytePairTokenizer, merge_symbols
from wattgale.llm.tokenizing import resolve_tokenizer_path

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@given(st.lists(st.integers(0, 2), max_size=30), st.randoms())
def test_heap_merge_matches_brute_force(symbols, rng):
    merges = {}
    for rank in range(12):
        merges.setdefault(
            (rng.randrange(3 + rank // 2), rng.randrange(3 + rank // 2)),
            (rank, 3 + rank),
        )
    expected = list(symbols)
    while candidates := [
        (merges[pair], pos)
        for pos, pair in enumerate(pairwise(expected))
        if pair in merges
    ]:
        (_, merged), pos = min(candidates)
        expected[pos : pos + 2] = [merged]
    assert merge_symbols(symbols, merges) == expected


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_round_trip_matches_reference_tokenizer(spark, name):
    rng = random.Random(3)
    chars = [chr(codepoint) for codepoint in (*range(0x3100), *range(0x1F300, 0x1F400))]
    random_texts = [
        "".join(rng.choices(chars + [*" \n'sa"] * 1000, k=200)) for _ in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_prose(0, 40_000)]
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer = BytePairTokenizer(spark, resolve_tokenizer_path(name))
    actual = collect_by_id(tokenizer.round_trip(documents(spark, texts)))
    assert actual == collect_by_id(
        tokenizer.decode(tokenizer.encode(documents(spark, texts)))
    )
    for doc_id, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert (actual[doc_id]["ids"], actual[doc_id]["decoded"]) == (
            ids,
            reference.decode(ids, False),
        ), text
        assert name == WORDS or actual[doc_id]["decoded"] == (text or "")


def test_decode_skips_invalid_ids_and_replaces_truncated_utf8(spark):
    ids_df = make_df(
        spark,
        "n INT, ids ARRAY<INT>",
        [(0, None), (1, [64, None, -1, 99_999, 65]), (2, []), (3, [127])],
    )
    decoded_df = BytePairTokenizer(spark, resolve_tokenizer_path(BYTES)).decode(ids_df)
    assert collect_sorted(decoded_df, "n", "decoded") == [
        (0, ""),
        (1, "ab"),
        (2, ""),
        (3, "\N{REPLACEMENT CHARACTER}"),
    ]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    tokenizer = BytePairTokenizer(spark, resolve_tokenizer_path(WORDS))
    docs = documents(spark, [(None, "A"), (None, "A")]).withColumns(
        {"ids": lit("old"), "_fields": lit(7)}
    )
    assert (
        collect_sorted(
            tokenizer.round_trip(docs), "doc_id", "ids", "decoded", "_fields"
        )
        == [(None, [320], "a</w>", 7)] * 2
    )
    assert tokenizer.round_trip(documents(spark, [])).isEmpty()


def test_rejects_tokenizer_file_with_unsupported_options(spark, tmp_path):
    spec = json.loads(Path(resolve_tokenizer_path(BYTES)).read_bytes())
    spec["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte_fallback"):
        BytePairTokenizer(spark, str(tmp_path / "other.json"))


def test_query_digests_match_reference_tokenizer(spark, data_dir):
    reference = Tokenizer.from_file(resolve_tokenizer_path(WORDS))
    expected = []
    for row in read_sample_table(data_dir, "documents"):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        texts = (" ".join(map(str, ids)), reference.decode(ids, False))
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert collect_sorted(queries.bpe_round_trip(spark, data_dir)) == sorted(expected)
