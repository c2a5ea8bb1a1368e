"""Exact BM25 search of a corpus for a table of queries.

The texts are scanned once. Spark computes the corpus statistics and hash-partitions the documents into bounded shards,
which avoids skew even for the most frequent term. Each shard stores the blocks and summaries of `posting_blocks`.
A search makes two passes over the shards: the first scores a few candidates per shard to get a score threshold for each
query, and the second skips blocks whose upper bound is below it. Scores are integers, so they never depend on the plan.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattgale.llm.frames import get_shuffle_partitions, materialise_step
from wattgale.llm.posting_blocks import MAX_IMPACT, Shard, ShardSearcher
from wattgale.llm.tasks import sanitize_utf8, iter_batch_slices
from wattgale.llm.words import ALPHANUMERIC_SPLITTER
from wattgale.operators.joins import broadcast_if_small

# Query terms per broadcast batch, at 16 bytes each. Each additional batch rescans the index.
QUERY_BATCH_TERMS = 2**22

# Id of the empty sentinel term. Every document with words has it, so corpus totals are aggregated like any other term.
_ALL_DOCUMENTS = -1
# Per-document storage overhead in a shard, measured in postings.
_POSTINGS_PER_DOCUMENT = 32
# When estimating broadcast size, a long term counts as one extra row per this many bytes.
_TERM_BYTES_PER_ROW = 16

_SHARD_TYPES = {field.name: pa.list_(pa.int32()) for field in fields(Shard)} | {
    "term_ids": pa.list_(pa.int64()),
    "summaries": pa.binary(),
    "doc_ids": pa.list_(pa.int64()),
}
# A shard is one row of several megabytes, so Parquet must be able to close a row group after any row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with k1 in tenths and b in percent. A score is the sum of weight times impact over the terms."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100"
            )

    @staticmethod
    def weight(doc_freq: Column, n_documents: int) -> Column:
        """Return a term's inverse document frequency in thousandths."""
        return floor(1000 * ln((2.0 * n_documents + 2) / (2.0 * doc_freq + 1)))

    def damping(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return, per document length, the term frequency in thousandths at which the impact is half its maximum."""
        relative_lengths = [
            self.b_percent * length * n_documents // n_terms
            for length in lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )

    @staticmethod
    def impacts(tf: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies in millionths."""
        return 1000 * MAX_IMPACT * tf // (1000 * tf + damping)


@dataclass(frozen=True)
class IndexLayout:
    """Target number of postings per shard and documents per block. Neither affects search results."""

    shard_postings: int = 2**19
    block_size: int = 16


def count_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per text and distinct UTF-8 `term`, with its `tf`, the text's `length` and the other columns.

    A text with at least one term also gets a row for the empty sentinel term, whose `tf` is the text's length.
    """
    passthrough_df = df.drop(text_col)

    def count_partition_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch[text_col])
        ):
            words = ALPHANUMERIC_SPLITTER.split(chunk[text_col])
            encoded = words.values.dictionary_encode()
            lengths = np.diff(words.bounds)
            terms = pa.concat_arrays(
                [encoded.dictionary.cast(pa.binary()), pa.array([b""])]
            )
            row_term_keys = (
                np.repeat(np.arange(len(lengths)) * len(terms), lengths)
                + encoded.indices.to_numpy()
            )
            (row_term_keys, tf), nonempty_rows = np.unique_counts(
                row_term_keys
            ), np.flatnonzero(lengths)
            row_indices, term_indices = np.divmod(
                np.append(row_term_keys, (nonempty_rows + 1) * len(terms) - 1),
                len(terms),
            )
            columns = {
                name: chunk[name].take(row_indices)
                for name in chunk.schema.names
                if name != text_col
            }
            counts = {
                "tf": np.append(tf, lengths[nonempty_rows]).astype(np.int32),
                "length": lengths[row_indices].astype(np.int32),
            }
            yield pa.record_batch(columns | {"term": terms.take(term_indices)} | counts)

    schema = passthrough_df.selectExpr(
        "*", "binary(NULL) AS term", "int(NULL) AS tf", "int(NULL) AS length"
    ).schema
    return df.withColumn(text_col, sanitize_utf8(text_col)).mapInArrow(
        count_partition_terms, schema
    )


def _build_shard_row(
    postings: pa.Table, scoring: Bm25, corpus_totals: tuple[int, int], block_size: int
) -> pa.Table:
    """Build a shard and serialise it as a single row. Its documents are numbered in tie-break order."""
    postings = postings.sort_by([("doc_id", "ascending"), ("row_id", "ascending")])
    is_doc_start = np.diff(postings["row_id"].to_numpy(), prepend=-1) != 0
    doc_indices = is_doc_start.cumsum() - 1
    first_postings = postings.filter(is_doc_start)
    damping = scoring.damping(first_postings["length"].to_numpy(), *corpus_totals)
    impacts = scoring.impacts(
        postings["tf"].to_numpy().astype(np.int64), damping[doc_indices]
    )
    shard = Shard.build(
        doc_indices, postings["term_id"].to_numpy(), impacts, block_size
    )
    row = vars(shard) | {
        "summaries": shard.summaries.tobytes(),
        "doc_ids": first_postings["doc_id"].to_pylist(),
    }
    return pa.table(
        {
            name: pa.array([row[name]]).cast(arrow_type)
            for name, arrow_type in _SHARD_TYPES.items()
        }
    )


def _deserialise_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Shard, pa.Array]]:
    """Yield a shard and its document ids for each row produced by `_build_shard_row`."""
    for batch in batches:
        for row_index in range(len(batch)):
            row = {name: batch[name][row_index] for name in _SHARD_TYPES}
            doc_ids = row.pop("doc_ids").values
            summaries = np.frombuffer(row.pop("summaries").as_buffer(), np.uint8)
            yield Shard(
                **{name: scalar.values.to_numpy() for name, scalar in row.items()},
                summaries=summaries,
            ), doc_ids


def _search_top_k(
    shards_df: DataFrame, queries_df: DataFrame, k: int, search_fn: Callable
) -> DataFrame:
    """Return the top `k` hits of `search_fn` across shards for a bounded batch of queries with score threshold `floor`."""
    broadcast_queries = shards_df.sparkSession.sparkContext.broadcast(
        queries_df.select("query", "floor", "terms").toArrow()
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, thresholds, terms = (
            column.combine_chunks() for column in broadcast_queries.value.columns
        )
        term_ids, weights = (field.to_numpy() for field in terms.values.flatten())
        spans = (slice(*span) for span in pairwise(terms.offsets.to_pylist()))
        queries = [
            (term_ids[span], weights[span], threshold)
            for span, threshold in zip(spans, thresholds.to_pylist())
        ]
        for shard, doc_ids in _deserialise_shards(batches if queries else ()):
            searcher = ShardSearcher(shard, k)
            results = [search_fn(searcher, *query) for query in queries]
            doc_indices, scores = (np.concatenate(arrays) for arrays in zip(*results))
            hit_query_ids = np.repeat(
                query_ids.to_numpy(), [len(top_docs) for top_docs, _ in results]
            )
            yield pa.record_batch(
                {
                    "query": hit_query_ids,
                    "doc_id": doc_ids.take(doc_indices),
                    "score": scores,
                }
            )

    # Spark applies the rank limit within each task before the shuffle.
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    hits_df = shards_df.mapInArrow(
        search_partition, "query BIGINT, doc_id BIGINT, score BIGINT"
    )
    return materialise_step(
        hits_df.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= k
        ),
        "hits",
    )


@dataclass(frozen=True)
class LexicalIndex:
    """A BM25 index: the materialised `shards` of all documents and a `lexicon` of weights for some or all terms."""

    lexicon: DataFrame
    shards: DataFrame
    has_all_terms: bool

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        vocabulary_df: DataFrame | None = None,
        scoring: Bm25 = Bm25(),
        layout: IndexLayout = IndexLayout(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "LexicalIndex":
        """Index every document by all its terms, or only by those in the `text` column of `vocabulary_df`.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Document lengths and
        corpus totals always include all terms. Every row is a document, even if its integer id is null or duplicated.
        """
        spark = docs_df.sparkSession
        corpus_df = docs_df.select(
            monotonically_increasing_id(), col(id_col).cast("BIGINT"), text_col
        )
        corpus_df = corpus_df.toDF("row_id", "doc_id", "text")
        terms_df = count_terms(
            (corpus_df if vocabulary_df is None else vocabulary_df).select("text"),
            "text",
        ).select("term")
        term_id = when(F.length("term") > 0, monotonically_increasing_id()).otherwise(
            _ALL_DOCUMENTS
        )
        terms_df = materialise_step(
            terms_df.distinct().withColumn("term_id", term_id), "terms"
        )
        effective_rows = (
            terms_df.selectExpr(
                f"sum(1 + length(term) DIV {_TERM_BYTES_PER_ROW})"
            ).first()[0]
            or 0
        )
        postings_df = (
            count_terms(corpus_df, "text")
            .join(broadcast_if_small(terms_df, rows=effective_rows), "term")
            .drop("term")
        )
        postings_df = materialise_step(postings_df, "postings")

        counts_df = materialise_step(
            postings_df.groupBy("term_id").agg(
                count("*").alias("df"), F.sum("tf").alias("tf")
            ),
            "counts",
        )
        total_exprs = (
            F.max(when(col("term_id") == _ALL_DOCUMENTS, col(name)))
            for name in ("df", "tf")
        )
        n_documents, n_terms, n_postings = (
            total or 0 for total in counts_df.agg(*total_exprs, F.sum("df")).first()
        )
        weights_df = counts_df.select(
            "term_id", scoring.weight(col("df"), n_documents).alias("weight")
        )
        lexicon_df = materialise_step(
            terms_df.join(weights_df, "term_id", "left"), "lexicon"
        )

        n_shards = (
            1
            + (n_postings + _POSTINGS_PER_DOCUMENT * n_documents)
            // layout.shard_postings
        )
        sharded_postings_df = postings_df.where(col("term_id") != _ALL_DOCUMENTS)
        sharded_postings_df = sharded_postings_df.withColumn(
            "shard", pmod(xxhash64("row_id"), n_shards).cast("INT")
        )
        shards_df = sharded_postings_df.repartitionById(
            min(n_shards, get_shuffle_partitions(spark)), "shard"
        ).groupBy("shard")
        shards_df = shards_df.applyInArrow(
            lambda postings: _build_shard_row(
                postings, scoring, (n_documents, n_terms), layout.block_size
            ),
            from_arrow_schema(pa.schema(_SHARD_TYPES)),
        )
        return cls(
            lexicon_df,
            materialise_step(shards_df, "shards", _LARGE_ROW_WRITE_OPTIONS),
            vocabulary_df is None,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory so it can be reused across sessions."""
        self.shards.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(f"{path}/shards")
        self.lexicon.write.parquet(f"{path}/lexicon")
        self.lexicon.sparkSession.sql(
            f"SELECT {self.has_all_terms} AS has_all_terms"
        ).write.parquet(f"{path}/about")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LexicalIndex":
        """Load a saved index. Fails if the index was only partially written."""
        lexicon_df, shards_df, metadata_df = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("lexicon", "shards", "about")
        )
        return cls(lexicon_df, shards_df, metadata_df.first().has_all_terms)

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        id_col: str = "item_id",
        text_col: str = "text",
        batch_terms: int = QUERY_BATCH_TERMS,
    ) -> DataFrame:
        """Return each query's top `k` documents with a positive score: `item_id`, 1-based `rank`, `doc_id` and `score`.

        Rows with the same id, including null, are merged into one query, and its terms are deduplicated.
        Ties are broken by ascending `doc_id`, nulls last. A query without terms has no results.
        Raises `ValueError` if the index was built for a vocabulary and a query term is outside it.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        terms_df = count_terms(
            queries_df.select(id_col, text_col).toDF("item_id", "text"), "text"
        ).select("item_id", "term")
        if not self.has_all_terms and (
            unknown := terms_df.join(self.lexicon, "term", "left_anti").first()
        ):
            raise ValueError(
                f"the index was not built for the term {unknown.term.decode()!r}"
            )
        weights_df = self.lexicon.where(
            (col("weight") > 0) & (col("term_id") != _ALL_DOCUMENTS)
        )
        vectors_df = terms_df.distinct().join(weights_df, "term").groupBy("item_id")
        vectors_df = vectors_df.agg(
            collect_list(struct("term_id", "weight")).alias("terms")
        )
        vectors_df = materialise_step(
            vectors_df.withColumn("query", monotonically_increasing_id()), "queries"
        )
        n_batches = math.ceil(
            (vectors_df.selectExpr("sum(size(terms))").first()[0] or 1) / batch_terms
        )

        def search_batch(batch_index: int) -> DataFrame:
            batch_df = vectors_df.where(
                pmod(xxhash64("query"), n_batches) == batch_index
            )
            without_summaries_df = self.shards.withColumn("summaries", lit(b""))
            candidates_df = _search_top_k(
                without_summaries_df,
                batch_df.withColumn("floor", lit(1)),
                k,
                ShardSearcher.guess,
            )
            thresholds_df = candidates_df.where(col("rank") == k).selectExpr(
                "query", "score AS floor"
            )
            return _search_top_k(
                self.shards,
                batch_df.join(thresholds_df, "query", "left").fillna(1, "floor"),
                k,
                ShardSearcher.best,
            )

        hits_df = reduce(DataFrame.union, map(search_batch, range(n_batches)))
        return hits_df.join(vectors_df, "query").select(
            "item_id", "rank", "doc_id", "score"
        )


def rank_documents(
    docs_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Index documents (`doc_id`, `text`) by the query terms and return the top `k` per query (`item_id`, `text`).

    Null texts and texts without terms are excluded from the statistics, and long texts are not truncated. Duplicate
    documents are all counted and get consecutive ranks. Either input may be empty. Other columns are ignored.
    """
    return LexicalIndex.build(docs_df, queries_df, scoring, layout).search(
        queries_df, k
    )
