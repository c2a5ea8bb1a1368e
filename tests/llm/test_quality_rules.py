import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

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
from wattgale.llm.quality_rules import QualityRules, apply_quality_rules


def reference_counts(text: str | None) -> dict:
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_base_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b c",
        "a b\n \n \na b\na b ",
        generate_prose(0, 60_000),
    ]
    texts += ["".join(rng.choices("ab#  \n", k=size)) for size in range(0, 400, 5)]
    rows_by_id = collect_by_id(apply_quality_rules(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= rows_by_id[doc_id].items(), text


@pytest.mark.parametrize(
    ("rule", "lines"),
    [
        (
            "navigation",
            [
                "Home | News | Contact us.",
                "Start > Garden > Tools",
                "One • Two • Three",
            ],
        ),
        (
            "boilerplate",
            [
                "All Rights Reserved.",
                "This site uses cookies.",
                "Please enable JavaScript.",
            ],
        ),
        (
            "punctuation",
            [
                "cheap pills cheap watches",
                "BUY!! NOW!! HERE!!",
                "the$$$ best### deal.%%% ever.",
            ],
        ),
        (
            None,
            [
                "What?!",
                "It ends here. And trails off",
                "As follows:",
                "Il dit « oui » et « non ».",
                "完了。",
                " ",
            ],
        ),
    ],
)
def test_each_rule_removes_matching_lines(spark, rule, lines):
    body = generate_prose(1, 200)
    [row] = collect_by_id(
        apply_quality_rules(documents(spark, ["\n".join([*lines, body])]))
    ).values()
    for name in ("navigation", "boilerplate", "punctuation"):
        assert row[f"n_{name}_lines"] == (len(lines) if name == rule else 0)
    assert row["clean_text"] == (body if rule else row["text"])
    assert row["kept"]


def test_document_is_rejected_only_above_max_lost_share(spark):
    rules = QualityRules(max_lost_share=0.5, min_words=1)
    texts = ["Good one.\njunk one", "Good one.\njunk ones", "Good one."]
    result = apply_quality_rules(documents(spark, texts), rules)
    assert collect_sorted(result, "doc_id", "lost_share", "kept") == [
        (0, 0.5, True),
        (1, 10 / 19, False),
        (2, 0.0, True),
    ]


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    docs = documents(
        spark,
        [
            (None, None),
            (1, generate_prose(2, 50)),
            (1, generate_prose(2, 50)),
            (2, generate_prose(2, 49)),
        ],
    )
    docs = docs.withColumns(
        {"kept": lit("old"), "n_words": lit("old"), "_fields": lit(7)}
    )
    result = apply_quality_rules(docs)
    assert collect_sorted(
        result, "doc_id", "n_words", "kept", "_fields", "clean_text = ''"
    ) == [
        (None, 0, False, 7, True),
        (1, 50, True, 7, False),
        (1, 50, True, 7, False),
        (2, 49, False, 7, False),
    ]
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_query_runs_as_single_native_scan_and_agrees_with_labels(spark, data_dir):
    result = queries.quality_rules(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))
    assert get_physical_plan(result.where("kept")).count("Generate") == 1
    rows_by_id = collect_by_id(result)
    for row in read_sample_table(data_dir, "documents"):
        assert (
            reference_counts(row["text"]).items() <= rows_by_id[row["doc_id"]].items()
        )
    labelled_rows = [
        (row["quality"], rows_by_id[row["doc_id"]])
        for row in read_sample_table(data_dir, "labels")
        if row["quality"] in (0, 1)
    ]
    label_matches = [
        row["kept"] == bool(quality)
        for quality, row in labelled_rows
        if not row["base_failed"]
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
