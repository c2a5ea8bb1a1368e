import hashlib
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_prose,
    setting,
    read_sample_table,
)
from tests.support import make_df, collect_sorted
from wattgale.llm import queries
from wattgale.llm.chunk_table import ChunkTable
from wattgale.llm.sentence_pieces import (
    SPACE_MARKER,
    SentencePieceSegmenter,
    PieceTokenizer,
    is_wordwise,
)
from wattgale.llm.tasks import WorkerSingleton
from wattgale.llm.tokenizing import resolve_tokenizer_path
from wattgale.sources.storage import materialise

MODEL_PATH = resolve_tokenizer_path("piece_bpe_32k.model")
MODEL_BYTES = Path(MODEL_PATH).read_bytes()
MODEL = SentencePieceSegmenter(MODEL_BYTES)

# Serialized protobuf fields that modify the model when appended to its file.
CROSS_WORD_PIECE = b"\x0a\x0d\x0a\x0b" + f"{SPACE_MARKER}of{SPACE_MARKER}the".encode()
UNIGRAM_SPEC = b"\x12\x02\x18\x01"
COLLAPSE_WHITESPACE_NO_PREFIX_SPEC = b"\x1a\x04\x18\x00\x20\x01"


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(3)
    fragments = [
        " ",
        "  ",
        SPACE_MARKER,
        "\n",
        "\r",
        "\t",
        "of",
        "the",
        "é",
        "日",
        "🙂",
        "<s>",
        "\x00",
        "7",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        " " * 40 + "of the",
        generate_prose(0, 20_000),
        *(generate_prose(seed, 50) for seed in range(50)),
    ]


@given(
    st.lists(
        st.text(
            st.sampled_from(f" {SPACE_MARKER}\nab\N{LOWER ONE QUARTER BLOCK}")
            | st.characters(codec="utf-8")
        )
    )
)
def test_per_word_segmentation_matches_full_text_encoding(texts):
    for text, words in zip(
        texts, MODEL.cut(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        normalized = MODEL.library.normalize(text)
        assert [word.decode() for word in words] == re.findall(
            f"{SPACE_MARKER}+[^{SPACE_MARKER}]*", normalized
        )
        assert [
            piece for word in words for piece in MODEL.segment(word)
        ] == MODEL.library.encode(text)


@pytest.mark.parametrize(
    ("change", "has_table"),
    [
        (b"", True),
        (COLLAPSE_WHITESPACE_NO_PREFIX_SPEC, True),
        (CROSS_WORD_PIECE, False),
        (UNIGRAM_SPEC, False),
    ],
)
def test_round_trip_matches_sentencepiece_with_and_without_cross_word_pieces(
    spark, tmp_path, change, has_table
):
    (path := tmp_path / "changed.model").write_bytes(MODEL_BYTES + change)
    reference = SentencePieceProcessor(model_proto=MODEL_BYTES + change)
    texts = make_edge_case_texts()
    assert is_wordwise(MODEL_BYTES + change) == has_table
    tokenizer = PieceTokenizer(
        spark, str(path), add_bos=True, add_eos=True, block_bytes=3000
    )
    expected = [
        reference.encode(text or "", add_bos=True, add_eos=True) for text in texts
    ]
    assert collect_sorted(
        tokenizer.round_trip(documents(spark, texts).coalesce(2)),
        "doc_id",
        "ids",
        "decoded",
    ) == [(doc_id, ids, reference.decode(ids)) for doc_id, ids in enumerate(expected)]


def test_chunk_table_segments_each_distinct_chunk_once_and_encodes_unseen_blocks(
    spark, tmp_path
):
    log_path = tmp_path / "segmented"

    class LoggingByteSegmenter:
        """Fake segmenter that splits on spaces, uses bytes as token IDs and logs every chunk it segments."""

        def cut(self, texts):
            return pc.split_pattern(texts.cast(pa.binary()), " ")

        def segment(self, chunk):
            with log_path.open("ab") as file:
                file.write(chunk + b" ")
            return list(chunk)

    texts = [f"the {generate_prose(seed, 30)} the" for seed in range(400)] + [
        "the the the"
    ] * 200
    docs_df = materialise(documents(spark, texts).repartition(3), "documents")
    table = ChunkTable.build(
        docs_df,
        "text",
        WorkerSingleton(spark, LoggingByteSegmenter),
        256,
        block_bytes=5000,
    )

    def encodes_correctly(df) -> bool:
        rows = df.select(
            "text", table.encode(col("text"), lambda ids: ids, "ARRAY<INT>")
        ).collect()
        return len(rows) > 0 and all(
            bytes(ids) == text.replace(" ", "").encode() for text, ids in rows
        )

    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert encodes_correctly(docs_df)
    assert sorted(log_path.read_text().split(" ")[:-1]) == sorted(
        {word for text in texts for word in text.split(" ")}
    )
    assert encodes_correctly(
        docs_df.filter("doc_id % 2 = 0").union(documents(spark, ["never seen"]))
    )


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark):
    rng = random.Random(4)
    special_ids = [0, 1, 2, 13, 198, 172, 229, 259, 28705]
    id_lists = [
        [rng.choice([*special_ids, rng.randrange(32_000)]) for _ in range(i % 9)]
        for i in range(300)
    ]
    ids_df = make_df(
        spark,
        "number INT, ids ARRAY<BIGINT>",
        [*enumerate(id_lists), (-2, None), (-1, [None, 6312])],
    )
    assert collect_sorted(
        PieceTokenizer(spark, MODEL_PATH).decode(ids_df), "number", "decoded"
    ) == [
        (-2, ""),
        (-1, "hell"),
        *((i, MODEL.library.decode(ids) or "") for i, ids in enumerate(id_lists)),
    ]


def test_handles_nulls_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = documents(spark, [(None, "hello"), (None, "hello"), (1, None)])
    docs_df = docs_df.withColumns(dict.fromkeys(["ids", "block"], lit("old")))
    tokenizer = PieceTokenizer(spark, MODEL_PATH)
    assert collect_sorted(tokenizer.encode(docs_df), "doc_id", "ids", "block") == [
        *[(None, [6312, 28709], "old")] * 2,
        (1, [], "old"),
    ]
    assert collect_sorted(
        tokenizer.round_trip(docs_df.filter("text IS NULL")), "ids", "decoded"
    ) == [([], "")]
    assert tokenizer.encode(docs_df.limit(0)).isEmpty()


def test_query_matches_sentencepiece_without_shuffle(spark, data_dir):
    def compute_expected_summary(text: str | None) -> tuple:
        ids = MODEL.library.encode(text or "", add_eos=True)
        outputs = " ".join(map(str, ids)), MODEL.library.decode(ids)
        return len(ids), *(
            hashlib.sha256(output.encode()).hexdigest() for output in outputs
        )

    result_df = queries.piece_round_trip(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_sorted(result_df) == sorted(
        (row["doc_id"], *compute_expected_summary(row["text"]))
        for row in read_sample_table(data_dir, "documents")
    )
