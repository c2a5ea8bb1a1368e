import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_table,
)
from tests.support import collect_sorted
from wattgale.llm import queries
from wattgale.llm.token_shards import (
    Shard,
    read_manifest,
    pack_ids,
    read_range,
    read_shards,
    unpack_ids,
    write_shards,
)
from wattgale.llm.tokenizing import resolve_tokenizer_path

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


def reference_token_ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@given(st.data(), st.integers(1, 32))
def test_bit_packing_is_little_endian_and_round_trips(data, bits):
    ids = data.draw(st.lists(st.integers(0, 2**bits - 1), max_size=40))
    packed = pack_ids(np.array(ids, np.uint32), bits)
    expected_int = sum(token_id << bits * i for i, token_id in enumerate(ids))
    assert packed == expected_int.to_bytes(-(-len(ids) * bits // 8), "little")
    assert unpack_ids(packed, bits, len(ids)).tolist() == ids


def test_rejects_id_overflow_and_truncated_shard():
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(np.array([8]), 3)
    with pytest.raises(ValueError, match="not a complete"):
        Shard(pa.BufferReader(b"\0" * 100))


def test_documents_round_trip_in_id_order_across_shards(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 170_000),
        *(generate_prose(seed, 50) for seed in range(40)),
    ]
    docs_df = documents(
        spark, [(7 * i - 20, text) for i, text in enumerate(texts)][::-1]
    )
    shards_dir = str(tmp_path / "with space")
    write_shards(
        docs_df,
        shards_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        2,
        block_ids=1001,
        shard_ids=500,
    )
    expected = reference_token_ids(texts)
    start_offsets = accumulate(map(len, expected), initial=0)
    assert collect_sorted(read_shards(spark, shards_dir)) == [
        (7 * i - 20, start, len(ids), ids)
        for i, (ids, start) in enumerate(zip(expected, start_offsets))
    ]
    shard_boundary = read_manifest(spark, shards_dir).filter("start > 0").first().start
    all_ids = list(chain(*expected))
    for start, stop in (
        (0, 5),
        (shard_boundary - 1500, shard_boundary + 1500),
        (len(all_ids) - 3, len(all_ids) + 9),
        (9, 9),
    ):
        assert (
            read_range(spark, shards_dir, start, stop).tolist() == all_ids[start:stop]
        )


@pytest.mark.parametrize(
    ("name", "end_id", "bits"),
    [("piece_bpe_32k.model", 2, 15), (BYTE_TOKENIZER_FILE, 70_000, 17)],
)
def test_ids_use_minimum_bit_width(spark, tmp_path, name, end_id, bits):
    write_shards(
        documents(spark, [generate_prose(0, 5000)]),
        str(tmp_path),
        resolve_tokenizer_path(name),
        end_id,
    )
    [row], [shard_path] = read_shards(spark, str(tmp_path)).collect(), tmp_path.glob(
        "*.tok"
    )
    assert row.ids[-1] == end_id
    assert 0 < shard_path.stat().st_size - row.n_tokens * bits / 8 < 100


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(
    spark, tmp_path
):
    docs_df = documents(spark, [(5, "a"), (None, None), (5, "a"), (-1, "")]).withColumn(
        "start", lit("old")
    )
    write_shards(
        docs_df, str(tmp_path / "odd"), resolve_tokenizer_path(BYTE_TOKENIZER_FILE), 2
    )
    assert collect_sorted(
        read_shards(spark, str(tmp_path / "odd")), "start", "doc_id", "n_tokens"
    ) == [
        (0, None, 1),
        (1, -1, 1),
        (2, 5, 2),
        (4, 5, 2),
    ]
    with pytest.raises(FileExistsError):
        write_shards(
            docs_df,
            str(tmp_path / "odd"),
            resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
            2,
        )
    write_shards(
        documents(spark, []),
        str(tmp_path / "none"),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        2,
    )
    assert read_shards(spark, str(tmp_path / "none")).isEmpty()


def test_query_reports_shard_offsets_counts_and_checksums(spark, data_dir):
    rows = sorted(
        read_sample_table(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = reference_token_ids([row["text"] for row in rows])
    assert collect_sorted(queries.token_shards(spark, data_dir)) == [
        (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids, start in zip(
            rows, expected, accumulate(map(len, expected), initial=0)
        )
    ]
