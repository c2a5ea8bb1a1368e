"""Corpus preprocessing pipeline: two quality filters, near-duplicate removal, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the input columns and update `n_chars` when the text changes. Empty input produces empty output, long texts
are never truncated, and columns other than `doc_id`, `text` and `n_chars` pass through unchanged, regardless of their
names or null values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wattgale.llm.bpe import BytePairTokenizer
from wattgale.llm.decontamination import decontaminate
from wattgale.llm.frames import shuffles_removed
from wattgale.llm.jaccard_join import JaccardJoin
from wattgale.llm.quality_rules import apply_quality_rules
from wattgale.llm.queries import WORD_TOKENIZER, quality_model, table, token_digests
from wattgale.llm.tokenizing import resolve_tokenizer_path
from wattgale.sources.storage import materialise_result

# Documents with a larger share of words in benchmark passages are treated as benchmark copies and dropped entirely.
MAX_CONTAMINATED_SHARE = 0.5
# Executor heaps are fully expanded after the join, so limit the tokenizer workers' word cache to 32 MiB.
WORD_CACHE_BITS = 19


def _apply_cleaning_step(
    docs: DataFrame, transform_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters rows and adds `clean_text`, avoiding name collisions with the input columns."""
    cleaned_df = transform_fn(
        docs.selectExpr("text", "struct(* EXCEPT (text)) AS rest")
    )
    columns = {name: col("rest")[name] for name in docs.columns} | {
        "text": col("clean_text")
    }
    if "n_chars" in columns:
        is_changed = col("clean_text") != col("text")
        columns["n_chars"] = when(is_changed, length("clean_text")).otherwise(
            columns["n_chars"]
        )
    return cleaned_df.select(*(column.alias(name) for name, column in columns.items()))


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines and documents that fail the rules (e.g. null or empty text). Does not deduplicate."""
    return _apply_cleaning_step(docs, lambda df: apply_quality_rules(df).filter("kept"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Null text is scored as empty; duplicates get the same score.

    The classifier is trained on the raw documents because the filtered set has too few low-quality examples.
    """
    model = quality_model(spark, sf_dir)

    def filter_by_quality(df: DataFrame) -> DataFrame:
        return (
            model.score(df)
            .filter("predicted = 1")
            .withColumn("clean_text", col("text"))
        )

    return _apply_cleaning_step(docs, filter_by_quality)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per cluster of exact and near duplicates. Texts with no words aren't clustered.

    Ties between rows with the same id and text go to the row whose JSON representation sorts first.
    """
    return JaccardJoin(docs).drop_near_duplicates()


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Null texts and duplicates are retained."""
    benchmark_df = table(spark, sf_dir, "benchmark")
    is_mostly_clean = col("n_hit") <= MAX_CONTAMINATED_SHARE * col("n_words")
    return _apply_cleaning_step(
        docs, lambda df: decontaminate(df, benchmark_df).filter(is_mostly_clean)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids`, the token count and digests of the ids and decoded text. Null text has no tokens."""
    tokenizer = BytePairTokenizer(
        spark, resolve_tokenizer_path(WORD_TOKENIZER), WORD_CACHE_BITS
    )
    return tokenizer.round_trip(docs).select("doc_id", "ids", *token_digests())


STAGES = [
    ("quality_rules", clean_lines),
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("bpe", encode),
]


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    if not stages:
        return table(spark, sf_dir, "documents")
    *upstream, (name, stage_fn) = stages
    return materialise_result(
        spark,
        lambda: stage_fn(spark, _run_stages(upstream, spark, sf_dir), sf_dir),
        name,
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output as Parquet on shared storage.

    After each write, the previous output and the stage's intermediate tables and shuffle files are released.
    """
    with shuffles_removed(spark):
        return _run_stages(STAGES, spark, sf_dir)
