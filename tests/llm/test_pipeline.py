import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    perturb_text,
    generate_prose,
)
from tests.support import make_df, collect_sorted
from wattgale.llm.tokenizing import resolve_tokenizer_path
from wattgale.sources.storage import children, get_scratch_root

ITEM = generate_prose(900, 30)
LONG_ITEM = generate_prose(901, 80)

# Synthetic documents. Most have a deliberate defect that one pipeline stage should detect.
TEXTS = {
    1: generate_prose(1, 120),
    2: None,
    3: "Home | News | Sport\n" + generate_prose(3, 120),
    4: generate_prose(4, 120).replace(" ", " | "),
    5: generate_prose(5, 120).upper(),
    6: generate_prose(1, 120),
    7: perturb_text(generate_prose(1, 120), 0, 1),
    8: f"{generate_prose(8, 120)}\n{ITEM}",
    9: LONG_ITEM,
    10: generate_prose(5, 120),
    11: generate_prose(11, 30_000),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write the input tables and return their directory.

    The labels mark uppercase text as low quality. The labelled texts are too short to pass the first stage.
    """
    path = tmp_path_factory.mktemp("corpus")
    training_texts = {
        doc_id: (
            generate_prose(doc_id, 40)
            if doc_id % 2
            else generate_prose(doc_id, 40).upper()
        )
        for doc_id in range(100, 160)
    }
    docs = [
        (doc_id, text, None, "made up", len(text or ""))
        for doc_id, text in (TEXTS | training_texts).items()
    ]
    tables = {
        "documents": make_df(spark, DOCUMENTS_SCHEMA, [*docs, docs[0]]),
        "labels": make_df(
            spark,
            "doc_id BIGINT, quality INT",
            [(doc_id, doc_id % 2) for doc_id in training_texts],
        ),
        "benchmark": make_df(
            spark, "item_id BIGINT, text STRING", [(0, ITEM), (1, LONG_ITEM)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture
def scratch_log(spark, monkeypatch) -> list:
    """Return a log of new scratch directory labels at the start of each stage, and a function listing current ones."""
    existing_dirs = set(children(spark, get_scratch_root(spark)))
    log = []

    def list_scratch_labels() -> list[str]:
        return [
            name.split("-")[0]
            for name in set(children(spark, get_scratch_root(spark))) - existing_dirs
        ]

    def with_logging(stage):
        return lambda *args: log.append(list_scratch_labels()) or stage(*args)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, with_logging(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return [log, list_scratch_labels]


def test_pipeline_applies_every_stage_and_cleans_up_intermediate_data(
    spark, folder, scratch_log
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected_texts = {
        1: TEXTS[1],
        3: generate_prose(3, 120),
        8: f"{generate_prose(8, 120)}\n.",
        10: TEXTS[10],
        11: TEXTS[11],
    }
    rows_by_id = collect_by_id(corpus_pipeline.run(spark, folder))
    assert {doc_id: row["ids"] for doc_id, row in rows_by_id.items()} == {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in expected_texts.items()
    }
    labels_at_stage_start, list_scratch_labels = scratch_log
    assert [*labels_at_stage_start, list_scratch_labels()] == [
        [],
        *([name] for name, _ in corpus_pipeline.STAGES),
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [1, 1, 3, 5, 6, 7, 8, 9, 10, 11]),
        ("quality_classifier", [1, 1, 2, 3, 4, 6, 7, 8, 9, 10, 11]),
        ("jaccard_join", [1, 2, 3, 4, 5, 8, 9, 11]),
        ("decontamination", [1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 11]),
    ],
)
def test_filter_stage_preserves_schema_and_handles_edge_case_rows(
    spark, folder, name, kept
):
    colliding_columns = [
        "kept",
        "score",
        "clean_text",
        "rest",
        "n_hit",
        "row_key",
        "odd.name",
    ]
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 100")
    docs = docs.withColumns(dict.fromkeys(colliding_columns, lit("mine")))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == kept
    assert all(
        row.n_chars == len(row.text or "")
        and {row[column] for column in colliding_columns} == {"mine"}
        for row in rows
    )


def test_encode_stage_handles_nulls_duplicates_and_column_collisions(spark, folder):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [{}, {"doc_id": 1, "text": "A"}, {"doc_id": 1, "text": "A"}],
    )
    result = corpus_pipeline.encode(spark, docs.withColumn("ids", lit("old")), folder)
    assert collect_sorted(result, "doc_id", "ids", "n_tokens") == [
        (None, [], 0),
        (1, [320], 1),
        (1, [320], 1),
    ]


def test_every_stage_handles_empty_input(spark, folder):
    assert all(
        stage(spark, make_df(spark, DOCUMENTS_SCHEMA, []), folder).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
