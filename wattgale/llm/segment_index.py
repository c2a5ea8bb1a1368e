"""Partition-based candidate generation for an exact Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

Sets are grouped into size bands, and each band hashes all shingles into its own number of segments. Suppose two sets
differ by at most H shingles, and one assigns its segments levels of 0, 1 or 2 that sum to H + 1. By the pigeonhole
principle, they differ in some segment by less than its level: the subsets are either equal or one deletion apart. It is
therefore enough to index subsets and their one-deletion neighbourhoods, and each set can allocate its levels to the
segments with the shortest posting lists.

Posting lists are only counted and joined, never collected. DataFrames joined on a potentially skewed key are
materialised first, because adaptive query execution (AQE) only splits skewed keys in a join of plain shuffles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, expr

from wattgale.functions.columns import named_aggregates, with_columns
from wattgale.llm.frames import get_shuffle_partitions, materialise_step, uniform
from wattgale.llm.private_subsets import count_private_subsets
from wattgale.llm.shingles import iter_segment_entries
from wattgale.llm.tasks import iter_batch_slices

_ENTRY_TYPES = {
    "signature": "BIGINT",
    "n_shingles": "BIGINT",
    "is_own_band": "BOOLEAN",
    "segment": "INT",
    "levels": "TINYINT",
    "all_levels": "INT",
    "is_deletion": "BOOLEAN",
}


@dataclass(frozen=True)
class SegmentIndex:
    """Inverted index over shingles of `width` words, for a Jaccard similarity of at least `percent` / 100."""

    width: int
    percent: int

    def screen(self, texts: DataFrame, text_bytes: int = 0) -> DataFrame:
        """Replace `text` with `n_shingles` and `is_alone`, which flags sets guaranteed to have no match.

        `text_bytes` is the approximate total size of the texts. A set with more than H segment subsets unique to it
        can allocate its levels at zero cost, so it has no match. This prunes most of a corpus without enumerating any
        deletion neighbourhoods.
        """
        counts = count_private_subsets(texts, self.width, self.percent, text_bytes)
        is_single_band = expr(
            f"length(bin((n_shingles * {self.percent} + 99) DIV 100)) = length(bin(n_shingles))"
        )
        can_prune = col("n_private") > self._differences_from_larger()
        can_prune &= is_single_band | (
            col("n_private_below") > self._differences_from_smaller()
        )
        return counts.withColumn("is_alone", can_prune | (col("n_shingles") == 0)).drop(
            "n_private", "n_private_below"
        )

    def matches(self, texts: DataFrame) -> DataFrame:
        """Return the probes (`is_probe`) and postings of each `list`, given materialised `set_id` and `text` rows.

        Every similar pair shares at least one posting list, with one set as the probe and the other as the posting.
        Lists with no probes are dropped. A list's `hub` is its set with the highest `centrality`, which increases with
        the frequency of the set's segments.
        """
        roles = materialise_step(
            self._roles(self._allocated(self._shared_entries(texts))), "roles"
        )
        list_stats = roles.groupBy("list").agg(
            *named_aggregates(
                is_probed="any(is_probe)",
                hub="max_by(set_id, centrality)",
                centrality="max(centrality)",
            )
        )
        probed_lists = materialise_step(
            list_stats.filter("is_probed").drop("is_probed"), "lists"
        )
        return materialise_step(
            roles.drop("centrality").join(probed_lists.hint("shuffle_hash"), "list"),
            "matches",
        )

    def _differences_from_larger(self) -> Column:
        return expr(f"n_shingles * {100 - self.percent} DIV {self.percent}")

    def _differences_from_smaller(self) -> Column:
        return expr(f"n_shingles * {2 * (100 - self.percent)} DIV {100 + self.percent}")

    def _entries(self, texts: DataFrame) -> DataFrame:
        """Generate the index entries for each `set_id` with `iter_segment_entries`, including deletions."""
        width, percent = self.width, self.percent

        def generate_entries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for sub_batch in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_batch_slices(batch["text"])
            ):
                for entries in iter_segment_entries(
                    sub_batch["text"], width, percent, deletions=True
                ):
                    columns = {name: entries[name] for name in _ENTRY_TYPES}
                    yield pa.record_batch(
                        {"set_id": sub_batch["set_id"].take(entries["row"])} | columns
                    )

        fields = [
            "set_id BIGINT",
            *(f"{name} {data_type}" for name, data_type in _ENTRY_TYPES.items()),
        ]
        return texts.mapInArrow(generate_entries, ", ".join(fields))

    def _shared_entries(self, texts: DataFrame) -> DataFrame:
        """Return entries that match another entry's signature, with its posting counts in `subsets` and `deletions`.

        A set is indexed only in its own band. In the band below, it only probes.
        """
        n_partitions = get_shuffle_partitions(texts.sparkSession)
        entries = self._entries(
            texts.select("set_id", "text").repartition(n_partitions, "set_id")
        )
        posting_counts = entries.groupBy("signature").agg(
            *named_aggregates(
                subsets="count_if(is_own_band AND NOT is_deletion)",
                deletions="count_if(is_own_band AND is_deletion)",
                is_shared="count(*) > 1 AND any(is_own_band) AND NOT every(is_deletion)",
            )
        )
        shared_signatures = materialise_step(
            posting_counts.filter("is_shared").drop("is_shared"), "lists"
        )
        return entries.join(shared_signatures.hint("shuffle_hash"), "signature")

    def _allocated(self, entries: DataFrame) -> DataFrame:
        """Explode entries to one row per applicable `level`, setting `is_raised` if the segment is allocated it.

        The cost of level 1 is the number of other sets with the same subset, and the cost of level 2 is the number
        that are one deletion away. Segments with no shared entry have zero cost. A set probes only for smaller
        matches. Allocation starts with every segment at its maximum level and greedily drops the most expensive levels
        until H + 1 remain. In the rare case that a set starts with fewer, it probes the whole band.
        """
        band_window = Window.partitionBy("set_id", "is_own_band")
        segment_window = Window.partitionBy("set_id", "is_own_band", "segment")
        n_exact_matches = expr("IF(is_deletion, 0, subsets - INT(is_own_band))")
        n_near_matches = expr(
            "CASE WHEN is_deletion THEN subsets WHEN levels = 2 THEN deletions ELSE 0 END"
        )
        log_frequency = expr(
            "IF(is_deletion OR segment < 0, 0, INT(log2(subsets + 1)))"
        )
        tie_break = uniform("set_id") / 1e6
        entry_costs = entries.repartition("set_id").withColumns(
            {
                "equal_cost": F.sum(n_exact_matches).over(segment_window),
                "near_cost": F.sum(n_near_matches).over(segment_window),
                "centrality": F.sum(log_frequency).over(band_window) / col("all_levels")
                + tie_break,
            }
        )
        entry_levels = with_columns(
            entry_costs,
            level="explode(sequence(1 + INT(is_deletion), greatest(levels, 1)))",
        )
        cost = expr("IF(level = 1, equal_cost, greatest(equal_cost, near_cost))")
        cost_desc_window = band_window.orderBy(
            col("segment") >= 0, cost.desc(), "segment", desc("level")
        )
        drop_cutoff = col("all_levels") - self._differences_from_smaller()
        return entry_levels.withColumn(
            "is_raised", dense_rank().over(cost_desc_window) > drop_cutoff
        )

    @staticmethod
    def _roles(entry_levels: DataFrame) -> DataFrame:
        """Return the postings and the probes that have a match. Subsets and deletions use separate posting lists."""
        n_matches = "CASE WHEN level = 1 THEN equal_cost WHEN is_deletion THEN subsets ELSE deletions END"
        probe = f"true, xxhash64(signature, level = 2 AND NOT is_deletion), is_raised AND {n_matches} > 0"
        posting = "false, xxhash64(signature, is_deletion), is_own_band AND level = 1 + INT(is_deletion)"
        roles = entry_levels.selectExpr(
            "set_id",
            "centrality",
            f"stack(2, {probe}, {posting}) AS (is_probe, list, applies)",
        )
        return roles.filter("applies").drop("applies")
