"""Cluster near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

1. Exact duplicates are collapsed into one shingle set.
2. `segment_index` prunes sets that cannot match and generates candidates for the rest.
3. `verification` compares the candidates' actual shingles.
4. `components` computes the connected components of the matches.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from wattgale.functions.columns import named_aggregates
from wattgale.llm.components import find_component_roots
from wattgale.llm.frames import materialise_step, unique_column_name
from wattgale.llm.segment_index import SegmentIndex
from wattgale.llm.verification import BLOCK_BYTES, MatchVerifier
from wattgale.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small

# A row key uses about twice the memory of a narrow row.
MAX_BROADCAST_KEYS = MAX_BROADCAST_ROWS // 2


class JaccardJoin:
    """Matches documents whose sets of `width`-word shingles have a Jaccard similarity of at least `percent` / 100.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `width` words is a
    single shingle. Matches are verified on the actual words, while set sizes are counts of 64-bit hashes. `docs` is
    scanned several times, so it should be materialised.

    Null or blank text has no shingles and never matches, even its exact duplicates. Long texts are not truncated, and
    the threshold is inclusive. Every row is treated as a document, even if its id is null or duplicated; null ids sort
    last. Empty input gives empty results. Other columns do not affect matching.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 75,
        id_col: str = "doc_id",
        text_col: str = "text",
        block_bytes: int = BLOCK_BYTES,
        max_broadcast_rows: int = MAX_BROADCAST_KEYS,
    ):
        if not 50 <= percent <= 100 or width < 1:
            raise ValueError("percent must be from 50 to 100, and width at least 1")
        self._docs = docs
        self._index = SegmentIndex(width, percent)
        self._block_bytes = block_bytes
        self._max_broadcast_rows = max_broadcast_rows
        text = coalesce(text_col, lit(""))
        # Key rows by id, using the text hash only to distinguish duplicate ids. Field order sets the tie-break order.
        key_fields = (
            isnull(id_col).alias("has_no_id"),
            col(id_col).alias("doc_id"),
            xxhash64(text).alias("hash"),
        )
        self._row_key = struct(*key_fields)
        self._rows = docs.select(self._row_key, text).toDF("row_key", "text")

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component)."""
        return self._grouped.select("row_key.doc_id", "n_shingles", "component_id")

    def drop_near_duplicates(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest id in each component and all of its columns.

        Ties are broken by the smallest text hash, then by the sort order of the rows serialised as JSON.
        """
        key_counts = self._grouped.groupBy("row_key", "is_first").count()
        duplicate_keys = materialise_step(
            key_counts.filter("NOT is_first OR count > 1"), "affected"
        )
        unique_rows = self._meet(self._docs, self._row_key, duplicate_keys, "left_anti")
        tied_keys = duplicate_keys.filter("is_first")
        if tied_keys.isEmpty():
            return unique_rows
        tied_rows = self._meet(self._docs, self._row_key, tied_keys, "left_semi")
        groups = tied_rows.select(
            self._row_key.alias("key"), struct("*").alias("row")
        ).groupBy("key")
        return unique_rows.union(
            groups.agg(*named_aggregates(row="min_by(row, to_json(row))")).select(
                "row.*"
            )
        )

    def copies(self) -> DataFrame:
        """Return each row's `doc_id` and `original_id` (the smallest id with identical text)."""
        return self._keyed.join(self._distinct, "digest").selectExpr(
            "row_key.doc_id", "first.doc_id AS original_id"
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct texts as `left_id`, `right_id` and `similarity`.

        Each text is identified by its `original_id` (see `copies`). A cluster of n near-duplicates has up to
        n (n - 1) / 2 pairs; `components` avoids enumerating them.
        """
        edges = self._verifier.links()
        for endpoint in ("parent", "node"):
            edges = edges.join(
                self._sets.selectExpr(
                    f"set_id AS {endpoint}", f"first.doc_id AS {endpoint}_id"
                ),
                endpoint,
            )
        ids = sort_array(array("parent_id", "node_id"))
        return edges.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )

    def _meet(
        self,
        texts: DataFrame,
        row_key: Column,
        keys: DataFrame,
        how: str,
        *extra_cols: str,
    ) -> DataFrame:
        """Join `texts` to a materialised `row_key` table, broadcasting it if small to avoid shuffling the texts."""
        key_col = unique_column_name(texts, "_row_key")
        keys = broadcast_if_small(
            keys.select(col("row_key").alias(key_col), *extra_cols),
            self._max_broadcast_rows,
        )
        return texts.join(keys, row_key == col(key_col), how)

    @cached_property
    def _keyed(self) -> DataFrame:
        """All rows, with the text replaced by its `digest` and `n_bytes`."""
        digests = self._rows.selectExpr(
            "row_key",
            "unhex(sha2(text, 256)) AS digest",
            "octet_length(text) AS n_bytes",
        )
        return materialise_step(digests, "digests")

    @cached_property
    def _distinct(self) -> DataFrame:
        """One row per distinct text, with its smallest row key as `first`."""
        aggregates = named_aggregates(
            first="min(row_key)", n_bytes="max(n_bytes)", n_rows="count(*)"
        )
        return materialise_step(
            self._keyed.groupBy("digest").agg(*aggregates), "distinct"
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """Distinct texts with `set_id`, `n_shingles` and `is_alone` (cannot match). Duplicates are not shingled."""
        duplicates = self._keyed.join(
            self._distinct.filter("n_rows > 1"), "digest"
        ).filter("row_key != first")
        originals = self._meet(
            self._rows,
            col("row_key"),
            materialise_step(duplicates.select("row_key"), "copies"),
            "left_anti",
        )
        screened = self._index.screen(
            originals, self._distinct.agg(F.sum("n_bytes")).first()[0] or 0
        )
        sets = self._distinct.join(
            screened.dropDuplicates(["row_key"]), col("first") == col("row_key")
        )
        sets = sets.select(
            "digest",
            "first",
            "n_shingles",
            "is_alone",
            monotonically_increasing_id().alias("set_id"),
        )
        return materialise_step(sets, "sets")

    @cached_property
    def _verifier(self) -> MatchVerifier:
        """The verifier for the shingle sets that may have a match."""
        candidate_keys = self._sets.filter("NOT is_alone").selectExpr(
            "first AS row_key", "set_id"
        )
        candidate_rows = self._meet(
            self._rows, col("row_key"), candidate_keys, "inner", "set_id"
        )
        texts = materialise_step(
            candidate_rows.select("set_id", "text").distinct(), "texts"
        )
        return MatchVerifier(
            self._index.matches(texts),
            texts,
            self._index.width,
            self._index.percent,
            self._block_bytes,
        )

    @cached_property
    def _grouped(self) -> DataFrame:
        """All rows with their `component_id` and an `is_first` flag marking each component's representative."""
        labels = find_component_roots(
            self._verifier.spanning_edges()
        ).withColumnRenamed("node", "set_id")
        sets = self._sets.join(labels, "set_id", "left").withColumn(
            "root", coalesce("root", "set_id")
        )
        sets = materialise_step(
            sets.select("digest", "n_shingles", "first", "root"), "sets"
        )
        representatives = materialise_step(
            sets.groupBy("root").agg(F.min("first").alias("leader")), "leaders"
        )
        return self._keyed.join(
            sets.join(representatives, "root"), "digest"
        ).selectExpr(
            "row_key",
            "n_shingles",
            "IF(n_shingles = 0, row_key.doc_id, leader.doc_id) AS component_id",
            "n_shingles = 0 OR row_key = leader AS is_first",
        )
