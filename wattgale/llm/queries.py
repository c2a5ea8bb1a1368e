"""Predefined corpus queries. Each applies one operator to a full table and returns the complete result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    sha2,
    size,
    substring_index,
    when,
)

from wattgale.llm.bpe import BytePairTokenizer
from wattgale.llm.decontamination import decontaminate
from wattgale.llm.html_text import extract_main_text
from wattgale.llm.importance import resample
from wattgale.llm.jaccard_join import JaccardJoin
from wattgale.llm.language_id import LanguageModel
from wattgale.llm.lexical_search import rank_documents
from wattgale.llm.quality_classifier import QualityModel
from wattgale.llm.quality_rules import apply_quality_rules
from wattgale.llm.sentence_pieces import PieceTokenizer
from wattgale.llm.token_counts import TokenCounter
from wattgale.llm.token_shards import read_shards, write_shards
from wattgale.llm.tokenizing import resolve_tokenizer_path
from wattgale.llm.warc import read_warc, write_warc
from wattgale.queries import AS_OF
from wattgale.sources.storage import scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
END_OF_DOCUMENT_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol, repetition and removed-line counts, and whether it passes the rules."""
    return apply_quality_rules(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length. Uses a fresh cache by default."""
    counter = TokenCounter(
        spark,
        resolve_tokenizer_path(WORD_TOKENIZER),
        cache_dir or scratch_folder(spark, "token-cache"),
    )
    counts = counter.count(table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to packed token shards, read them back, and return each document's offset and checksum."""
    shard_dir = scratch_folder(spark, "token-shards")
    write_shards(
        table(spark, data_dir, "documents"),
        shard_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    shards_df = read_shards(spark, shard_dir, as_bytes=True)
    return shards_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and return it with its length."""
    extracted = extract_main_text(table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("BIGINT").alias("n_chars")
    )


def token_digests() -> list[Column]:
    """Return expressions for the token count and SHA-256 digests of a round trip's `ids` and `decoded` columns."""
    return [
        size("ids").cast("BIGINT").alias("n_tokens"),
        sha2(array_join(col("ids").cast("ARRAY<STRING>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with BPE, and return its token count and the digests of both results."""
    tokenizer = BytePairTokenizer(spark, resolve_tokenizer_path(WORD_TOKENIZER))
    return tokenizer.round_trip(table(spark, data_dir, "documents")).select(
        "doc_id", *token_digests()
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `n_folds`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("STRING")) % n_folds).eqNullSafe(fold)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are flagged `held_out` and not used in training."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", _in_fold(2, 4))
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, with a count and digest of the matched items."""
    return decontaminate(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("BIGINT").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier, holding out the labels of a third of the documents."""
    train_labels = table(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    return QualityModel.fit(table(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was `held_out` from training."""
    scored = quality_model(spark, data_dir).score(table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "score", "predicted"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at Jaccard similarity >= 0.75."""
    return JaccardJoin(table(spark, data_dir, "documents")).components()


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, storing duplicates as revisit records, then read back and summarise each record."""
    warc_dir = scratch_folder(spark, "warc")
    write_warc(table(spark, data_dir, "pages"), warc_dir, AS_OF)
    headers = col("headers")
    is_response = col("record_type") == "response"
    declared_bytes = col("http_headers")["content-length"].cast("BIGINT")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return read_warc(spark, warc_dir).select(
        headers["page-id"].cast("BIGINT").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].cast("BIGINT").alias("refers_to"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 5% sample."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return resample(docs, table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece, append EOS, decode it, and return the digests of both results."""
    tokenizer = PieceTokenizer(
        spark, resolve_tokenizer_path(PIECE_TOKENIZER), add_eos=True
    )
    return tokenizer.round_trip(table(spark, data_dir, "documents")).select(
        "doc_id", *token_digests()
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    return rank_documents(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
