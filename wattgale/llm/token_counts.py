"""Token counting with a cache keyed by content digest and tokenizer digest."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
    xxhash64,
)

from wattgale.llm.tasks import map_texts
from wattgale.llm.tokenizing import TokenizerFile, broadcast_library_encoder
from wattgale.sources.storage import create_empty_df, exists, materialise

# Broadcast cache misses to avoid shuffling the texts, provided both their count and share of rows are within limits.
MAX_BROADCAST_MISSES = 1_000_000
MAX_BROADCAST_SHARE = 0.1

_CACHE_SCHEMA = "content_digest BINARY, n_tokens BIGINT"


class TokenCounter:
    """Counts tokens with one tokenizer and caches the counts in an append-only Parquet folder.

    The cache is partitioned by tokenizer and version, so a lookup scans only its own partition. Jobs may write
    duplicate entries, for example when running concurrently; this does not affect results.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, cache_folder: str):
        self._spark = spark
        self._file = TokenizerFile(tokenizer_path)
        self._folder = f"{cache_folder}/tokenizer_digest={self._file.version_digest()}"

    def cached(self) -> DataFrame:
        """Return the cached `content_digest` and `n_tokens` rows for this tokenizer version."""
        if not exists(self._spark, self._folder):
            return create_empty_df(self._spark, _CACHE_SCHEMA)
        return self._spark.read.schema(_CACHE_SCHEMA).parquet(self._folder)

    def count(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's `doc_id`, `n_bytes` (UTF-8) and `n_tokens`, tokenizing only cache misses.

        Documents are deduplicated by digest, so only one document per uncached digest is reread and tokenized.

        Null text is treated as empty (0 bytes, 0 tokens), and long texts are not truncated. Null and duplicate ids are
        preserved, with one output row per input row. Empty input returns no rows. Other columns are ignored.
        """
        texts = docs.select(
            col(id_col).alias("doc_id"), coalesce(text_col, lit("")).alias("text")
        )
        texts = texts.withColumn("row_key", xxhash64("doc_id", "text"))
        n_bytes = octet_length("text").cast("BIGINT").alias("n_bytes")
        doc_digests = materialise(
            texts.select("doc_id", "row_key", n_bytes, self._digest(col("text"))),
            "digests",
        )

        unique_digests = doc_digests.groupBy("content_digest").agg(
            F.min("row_key").alias("row_key")
        )
        misses = materialise(
            unique_digests.join(self.cached(), "content_digest", "left_anti").select(
                "row_key"
            ),
            "misses",
        )
        if n_misses := misses.count():
            use_broadcast = n_misses <= min(
                MAX_BROADCAST_MISSES, MAX_BROADCAST_SHARE * doc_digests.count()
            )
            self._append(
                texts.join(
                    misses.hint("broadcast" if use_broadcast else "shuffle_hash"),
                    "row_key",
                    "left_semi",
                )
            )

        # Both sides of the final join are plain scans, so AQE can split partitions skewed by heavily duplicated texts.
        cache_entries = self.cached().join(
            unique_digests, "content_digest", "left_semi"
        )
        counts = materialise(
            cache_entries.groupBy("content_digest").agg(
                F.min("n_tokens").alias("n_tokens")
            ),
            "counts",
        )
        return doc_digests.join(counts, "content_digest", "left").select(
            "doc_id", "n_bytes", "n_tokens"
        )

    def _digest(self, text: Column) -> Column:
        """Return the SHA-256 of a text, normalising whitespace first if the tokenizer ignores differences in it."""
        if self._file.drops_spaces:
            text = trim(regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " "))
        return unhex(sha2(text, 256)).alias("content_digest")

    def _append(self, misses: DataFrame) -> None:
        encoder = broadcast_library_encoder(self._spark, self._file)

        def count_tokens(texts: pa.Array) -> pa.Array:
            return encoder.get()(texts).value_lengths().cast(pa.int64())

        text = col("text")
        counts = misses.select(
            self._digest(text),
            map_texts(text, count_tokens, "BIGINT").alias("n_tokens"),
        )
        counts.distinct().write.mode("append").parquet(self._folder)
