import math
import random
from collections import defaultdict
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_benchmark_df,
    collect_by_id,
    run_corpus_sql,
    documents,
    get_physical_plan,
    generate_prose,
    read_sample_table,
)
from tests.llm.corpus import alphanumeric_words as words_of
from tests.support import assert_same_rows, collect_sorted
from wattgale.llm import queries, sql
from wattgale.llm.benchmark_index import BenchmarkIndex, MatchLimits
from wattgale.llm.decontamination import decontaminate
from wattgale.llm.suffix_automaton import SuffixAutomaton

SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=12)


def sliding_windows(sequence: list, size: int) -> list[list]:
    return [sequence[i : i + size] for i in range(len(sequence) - size + 1)]


@given(st.lists(st.tuples(SYMBOL_LISTS, st.integers(1, 5)), max_size=5), SYMBOL_LISTS)
def test_automaton_finds_exact_ngram_hits_and_longest_matches(item_windows, stream):
    items = [item for item, _ in item_windows]
    windows = [window for _, window in item_windows]
    automaton = SuffixAutomaton.build(items, windows)
    matches = list(automaton.matches(stream))
    assert {
        (start, end, item)
        for start, end, _, items_ref in matches
        for item in automaton.items_of(items_ref)
    } == {
        (start, start + window, item_idx)
        for item_idx, (item, window) in enumerate(item_windows)
        for start, ngram in enumerate(sliding_windows(stream, window))
        if ngram in sliding_windows(item, window)
    }
    for _, end, length, _ in matches:
        match_lengths = (
            size
            for item in items
            for size in range(end + 1)
            if stream[end - size : end] in sliding_windows(item, size)
        )
        assert length == max(match_lengths)


@pytest.mark.parametrize(
    ("limits", "automaton_bytes"), [(MatchLimits(), 10**6), (MatchLimits(6, 0.5), 150)]
)
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, limits, automaton_bytes
):
    rng = random.Random(5)

    def random_text(size: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é", "É"]) + rng.choice(" ,\n_") for _ in range(size)
        )

    items = [
        (3 * i, random_text(size))
        for i, size in enumerate([0, 5, 6, 9, 10, 11, 14, 30, 60])
    ]
    texts = [
        random_text(20) + rng.choice(items)[1][rng.randrange(9) :] + random_text(9)
        for _ in range(60)
    ] + EDGE_CASE_TEXTS
    docs = documents(spark, texts)
    actual = collect_by_id(
        decontaminate(
            docs,
            make_benchmark_df(spark, items),
            limits,
            automaton_bytes=automaton_bytes,
        )
    )
    for doc_id, text in enumerate(texts):
        words, hit_positions, item_ids = words_of(text), set(), set()
        for item_id, item in items:
            size = max(
                min(
                    limits.words, math.ceil(limits.item_coverage * len(words_of(item)))
                ),
                1,
            )
            for start, ngram in enumerate(sliding_windows(words, size)):
                if len(words) < 200 and ngram in sliding_windows(words_of(item), size):
                    hit_positions.update(range(start, start + size))
                    item_ids.add(str(item_id))
        row = actual[doc_id]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            sorted(item_ids),
        )
        assert words_of(row["clean_text"]) == [
            word for pos, word in enumerate(words) if pos not in hit_positions
        ]
        assert hit_positions or row["clean_text"] == text


def test_removes_passage_at_end_of_long_text_but_not_across_documents(spark):
    item = "One two three four five six seven eight nine ten eleven zwölf"
    halves = ["one two three four five", "six seven eight nine ten"]
    texts = [f"{generate_prose(0, 200_000)} «Ça» ({item.replace(' ', ', ')})!", *halves]
    actual = collect_by_id(
        decontaminate(
            documents(spark, texts).coalesce(1), make_benchmark_df(spark, [(1, item)])
        )
    )
    assert actual[0]["clean_text"] == f"{generate_prose(0, 200_000)} «Ça» ()!"
    assert [(row["n_hit"], row["longest_match"]) for row in actual.values()] == [
        (12, 12),
        (0, 0),
        (0, 0),
    ]


def test_scans_documents_once_with_many_automata(spark):
    items = [(item_id, generate_prose(item_id, 30)) for item_id in range(600)]
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    docs = documents(
        spark,
        [f"{text} and {items[item_id - 1][1]}" for item_id, text in items] + ["clean"],
    ).coalesce(2)
    result = decontaminate(
        docs.mapInArrow(count_rows, docs.schema),
        make_benchmark_df(spark, items),
        automaton_bytes=1000,
    )
    assert collect_sorted(result, "doc_id", "n_hit", "item_ids") == [
        *(
            (doc_id, 60, sorted([str(doc_id), str((doc_id - 1) % 600)]))
            for doc_id in range(600)
        ),
        (600, 0, []),
    ]
    assert rows_scanned.value == 601 and "Exchange" not in get_physical_plan(result)


def test_automaton_file_size_is_small_multiple_of_text_size(spark):
    items = [(item_id, generate_prose(item_id, 50)) for item_id in range(1000)]
    index = BenchmarkIndex.build(make_benchmark_df(spark, items), MatchLimits())
    [index_file] = Path(index.folder.removeprefix("file:")).glob("*.arrow")
    assert index_file.stat().st_size < 8 * sum(len(text) for _, text in items)


def test_handles_document_with_many_spans(spark):
    result = decontaminate(
        documents(spark, ["the end " * 200_000]), make_benchmark_df(spark, [(1, "The")])
    )
    assert collect_sorted(result, "n_hit", "size(spans)", "clean_text") == [
        (200_000, 200_000, " end " * 200_000)
    ]


def test_handles_edge_case_items_duplicate_rows_column_collisions_and_empty_input(
    spark,
):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (10, "Leak"),
            (9, "leak"),
            (9, "leak"),
            (None, "two words"),
            (3, None),
            (4, "?!"),
        ],
    )
    docs = documents(
        spark, [(1, "a leak"), (1, "a leak"), (None, "Two words."), (2, None)]
    )
    docs = docs.withColumns(
        dict.fromkeys(["spans", "n_hit", "_found", "item_id"], lit(7))
    )
    assert collect_sorted(
        decontaminate(docs, benchmark_df),
        "doc_id",
        "n_hit",
        "item_ids",
        "clean_text",
        "_found",
    ) == [
        (None, 2, [], ".", 7),
        *[(1, 1, ["10", "9"], "a ", 7)] * 2,
        (2, 0, [], None, 7),
    ]
    assert (
        collect_sorted(decontaminate(docs, benchmark_df.limit(0)), "n_hit")
        == [(0,)] * 4
    )
    assert decontaminate(docs.limit(0), benchmark_df).isEmpty()


def test_query_matches_reference_sql_without_shuffle(spark, data_dir):
    result = queries.decontamination(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result)
    assert_same_rows(result.toArrow(), run_corpus_sql(sql.BENCHMARK_HITS, data_dir))


def test_query_item_ids_match_naive_ngram_lookup(spark, data_dir):
    item_ids_by_ngram = defaultdict(set)
    for item in read_sample_table(data_dir, "benchmark"):
        words = words_of(item["text"])
        for ngram in sliding_windows(words, min(len(words), 10)) if words else ():
            item_ids_by_ngram[tuple(ngram)].add(str(item["item_id"]))
    ngram_sizes = set(map(len, item_ids_by_ngram))

    def compute_expected(text: str | None) -> tuple:
        ngrams = (
            tuple(ngram)
            for size in ngram_sizes
            for ngram in sliding_windows(words_of(text), size)
        )
        matched_ids = {
            item_id for ngram in ngrams for item_id in item_ids_by_ngram.get(ngram, ())
        }
        return (
            len(matched_ids),
            sha256(",".join(sorted(matched_ids)).encode()).hexdigest(),
        )

    result = collect_sorted(
        queries.decontamination(spark, data_dir), "doc_id", "n_items", "items_sha256"
    )
    assert result == sorted(
        (row["doc_id"], *compute_expected(row["text"]))
        for row in read_sample_table(data_dir, "documents")
    )
    assert any(n_items for _, n_items, _ in result)
