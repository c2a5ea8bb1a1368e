import gzip
import random
import tracemalloc
from datetime import datetime
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.corpus import run_corpus_sql, get_physical_plan, generate_prose
from tests.support import assert_same_rows, make_df, collect_sorted
from wattgale.llm import queries, sql, warc
from wattgale.llm.bpe import BytePairTokenizer
from wattgale.llm.html_text import extract_main_text
from wattgale.llm.jaccard_join import JaccardJoin
from wattgale.llm.quality_rules import apply_quality_rules
from wattgale.llm.token_shards import read_shards, write_shards
from wattgale.llm.tokenizing import resolve_tokenizer_path
from wattgale.llm.warc import read_warc, write_warc
from wattgale.sources.storage import materialise

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
FETCHED_AT = datetime(2030, 1, 2, 3, 4, 5)


def member(payload: bytes, level: int = 6) -> bytes:
    """Build a gzip member containing a third-party-style WARC record. Level 0 stores the payload uncompressed."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nX-Note: folded\r\n  line\r\nContent-Length: {len(payload)}\r\n\r\n"
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    html_100_bytes = "é" * 50
    long_html = generate_prose(0, 300_000) + "\r\n\r\nWARC/1.1\r\n"
    # The second URL simulates a header injection attempt.
    pages = [
        (7, "http://a.example/é", html_100_bytes),
        (3, "http://b.example/a b\r\nWARC-Type: x", html_100_bytes),
    ]
    pages += [
        (None, "", html_100_bytes),
        (4, None, "x" * 99),
        (5, None, "x" * 99),
        (6, None, None),
    ]
    pages += [(8, None, long_html), (8, None, long_html), (9, None, long_html)]
    pages_df = make_df(spark, PAGES_SCHEMA, pages).withColumns(
        {"digest": lit(0), "refers_to": lit(0)}
    )
    output_dir = tmp_path / "with space"
    files_df = write_warc(pages_df, str(output_dir), FETCHED_AT, archive_bytes=1000)
    records_df = read_warc(spark, str(output_dir), split_bytes=50_000)
    columns = (
        "headers['page-id']",
        "record_type",
        "headers['refers-to-page-id']",
        "url",
        "string(payload)",
    )
    assert collect_sorted(records_df, *columns) == [
        (None, "response", None, "about:blank", html_100_bytes),
        (
            "3",
            "response",
            None,
            "http://b.example/a%20b%0D%0AWARC-Type:%20x",
            html_100_bytes,
        ),
        ("4", "response", None, "about:blank", "x" * 99),
        ("5", "response", None, "about:blank", "x" * 99),
        ("6", "response", None, "about:blank", ""),
        ("7", "revisit", "3", "http://a.example/é", ""),
        *[("8", "response", None, "about:blank", long_html)] * 2,
        ("9", "revisit", "8", "about:blank", ""),
    ]
    headers = {
        row.headers.get("page-id"): row.headers
        for row in records_df.select("headers").collect()
    }
    assert headers["7"]["warc-refers-to"] == headers["3"]["warc-record-id"]
    assert headers["7"]["warc-refers-to-target-uri"] == headers["3"]["warc-target-uri"]
    assert (
        headers["7"]["warc-payload-digest"]
        == f"sha256:{sha256(html_100_bytes.encode()).hexdigest()}"
    )
    for name, n_records, n_bytes in files_df.collect():
        content = (output_dir / name).read_bytes()
        assert len(content) == n_bytes
        assert (
            gzip.decompress(content).count(b"\r\nWARC-Date: 2030-01-02T03:04:05Z\r\n")
            == n_records
        )


@pytest.mark.parametrize("split_bytes", [97, 5000, 10**9])
def test_reads_each_record_once_when_payloads_contain_nested_archives(
    spark, tmp_path, split_bytes
):
    rng = random.Random(4)
    nested_archive = b"".join(member(rng.randbytes(3000)) for _ in range(30))
    payloads = [
        b"",
        member(b"inner") * 3,
        b"\x1f\x8b\x08" * 50,
        nested_archive,
        gzip.compress(b"no record"),
        b"last",
    ]
    members = [member(payload, level=0) for payload in payloads]
    (tmp_path / "tricky.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()
    actual = collect_sorted(
        read_warc(spark, str(tmp_path), split_bytes),
        "offset",
        "payload",
        "headers['x-note']",
    )
    offsets = accumulate(map(len, members), initial=0)
    assert actual == [
        (offset, payload, "folded line") for offset, payload in zip(offsets, payloads)
    ]


def test_splits_can_end_at_any_byte(spark, tmp_path):
    (tmp_path / "small.warc.gz").write_bytes(member(b"a") + member(b"b") + member(b"c"))
    assert collect_sorted(
        read_warc(spark, str(tmp_path), split_bytes=1), "string(payload)"
    ) == [("a",), ("b",), ("c",)]


@pytest.mark.parametrize("cut", [slice(0, 3), slice(900, 910), slice(-5, None)])
def test_corrupt_archive_fails_the_job(spark, tmp_path, cut):
    content = bytearray(
        b"".join(member(generate_prose(seed, 30).encode()) for seed in range(10))
    )
    del content[cut]
    (tmp_path / "damaged.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(spark, str(tmp_path), split_bytes=300).collect()


def test_rejects_single_member_archive_without_fully_decompressing_it():
    raw_records = gzip.decompress(member(generate_prose(0, 20_000).encode())) * 400
    reader = warc._ArchiveReader(
        pa.BufferReader(gzip.compress(raw_records, 1)), "one-member.warc.gz"
    )
    tracemalloc.start()
    with pytest.raises(warc.CorruptArchiveError):
        list(reader.records(0, 1))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(raw_records) / 10


@pytest.mark.parametrize(
    ("max_rows", "join"), [(1000, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_query_reports_revisits_and_shuffles_payloads_only_above_broadcast_limit(
    spark, tmp_path, monkeypatch, max_rows, join
):
    joined_dfs = []
    with_originals = warc._with_originals
    monkeypatch.setattr(warc, "MAX_BROADCAST_ROWS", max_rows)
    monkeypatch.setattr(
        warc,
        "_with_originals",
        lambda *args: joined_dfs.append(df := with_originals(*args)) or df,
    )
    long_html, short_html = "é" * 50, "x" * 99
    html_by_id = {
        7: long_html,
        3: long_html,
        9: long_html,
        4: short_html,
        5: short_html,
        6: None,
    }
    make_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, "u", html) for page_id, html in html_by_id.items()],
    ).write.parquet(f"{tmp_path}/pages.parquet")
    digests = {
        html: sha256((html or "").encode()).hexdigest() for html in html_by_id.values()
    }
    assert collect_sorted(queries.warc_round_trip(spark, str(tmp_path))) == [
        (3, 100, digests[long_html], "response", None),
        (4, 99, digests[short_html], "response", None),
        (5, 99, digests[short_html], "response", None),
        (6, 0, digests[None], "response", None),
        (7, 100, digests[long_html], "revisit", 3),
        (9, 100, digests[long_html], "revisit", 3),
    ]
    assert join in get_physical_plan(joined_dfs[0])


def test_crawl_to_token_shards_pipeline_handles_non_utf8_pages(spark, tmp_path):
    pages = [
        f"<nav>Home</nav><p>{generate_prose(seed, 80)} Café.</p>".encode("latin-1")
        for seed in (1, 1, 2)
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(member, pages)))
    pages_df = read_warc(spark, f"{tmp_path}/crawl.warc.gz").selectExpr(
        "offset AS doc_id", "string(payload) AS html"
    )
    cleaned_df = (
        apply_quality_rules(extract_main_text(pages_df))
        .filter("kept")
        .selectExpr("doc_id", "clean_text AS text")
    )
    deduplicated_df = JaccardJoin(
        materialise(cleaned_df, "cleaned")
    ).drop_near_duplicates()
    shards_dir = f"{tmp_path}/shards"
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    write_shards(deduplicated_df, shards_dir, tokenizer_path, end_id=50256)
    decoded_df = BytePairTokenizer(spark, tokenizer_path).decode(
        read_shards(spark, shards_dir)
    )
    expected_suffix = "Caf\N{REPLACEMENT CHARACTER}.<|endoftext|>"
    assert collect_sorted(decoded_df, "decoded") == sorted(
        (" ".join([*generate_prose(seed, 80).split(), expected_suffix]),)
        for seed in (1, 2)
    )


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(
        make_df(spark, PAGES_SCHEMA, []), str(tmp_path), FETCHED_AT
    ).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.warc_round_trip(spark, data_dir).toArrow(),
        run_corpus_sql(sql.ARCHIVED_RECORDS, data_dir),
    )
