"""Verify similarity join candidates without materialising the candidate pairs.

Sets are grouped by hub (their most central candidate) and hash-partitioned into blocks of bounded size. A tile is a
pair of blocks, restricted to the sets that match the other block in some posting list. Each tile is verified by a
single task, which compares the actual shingles.

An oversized group spans several blocks and would need a tile for every block pair. To avoid that, its sets are first
assigned to cores, which are subgroups whose members need not be compared with each other:

- sets that link to the hub, which handles near-duplicates;
- sets with too many unique shingles to link to each other, which handles pages from one template;
- sets that are connected after some rounds of comparisons within random blocks, which handles sparse clusters;
- sets that can link only within small groups (see `circles`), which handles templates whose variable words recur.

All four rules are exact. The remaining sets are compared with all blocks, but are delta-encoded against the hub rather
than sent as full texts.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, lit, pmod, xxhash64

from wattgale.functions.columns import named_aggregates, union_all, with_columns
from wattgale.llm.circles import (
    build_candidate_tiles,
    max_linkable_size,
    select_unlinkable_sets,
)
from wattgale.llm.components import find_component_roots
from wattgale.llm.frames import get_shuffle_partitions, materialise_step
from wattgale.llm.tiles import (
    LINKS_SCHEMA,
    VARIANTS_SCHEMA,
    compute_tile_links,
    encode_variants,
)

BLOCK_BYTES = 2**21

# Minimum weight of a text, which also bounds the number of sets in a block.
_MIN_TEXT_BYTES = 2**11
# A connected core takes the id of one of its sets. A core of mutually unlinkable sets has an id below this sentinel.
_NO_CORE = -1
_SEPARATE_CORE_SQL = f"{_NO_CORE} - 1 - hub"
# Keep iterating while each round connects at least this fraction of the sets that had no core.
_MIN_PROGRESS = 0.1


@dataclass(frozen=True)
class MatchVerifier:
    """Verifies `SegmentIndex.matches` against their `texts`, producing edges from a `node` to a smaller `parent`."""

    matches: DataFrame
    texts: DataFrame
    width: int
    percent: int
    block_bytes: int = BLOCK_BYTES

    def links(self) -> DataFrame:
        """Return every link exactly once, with its `similarity`."""
        return self._compare(
            self._tiles(self._blocks(self._families())),
            self._whole_texts,
            as_stars=False,
        )

    def spanning_edges(self) -> DataFrame:
        """Return edges that form exactly the same connected components as the full set of links."""
        blocks = self._blocks(self._families())
        multi_block = blocks.filter("n_blocks > 1")
        single_block = blocks.filter("n_blocks IS NULL")
        if multi_block.isEmpty():
            return self._compare(self._tiles(blocks), self._whole_texts, as_stars=True)
        variants = self._against_hubs(multi_block)
        payloads = self._whole_texts.union(
            variants.selectExpr("set_id", "hub AS base", "data")
        )
        hub_edges = variants.filter("is_linked AND set_id != hub")
        hub_edges = hub_edges.selectExpr(
            "greatest(set_id, hub) AS node", "least(set_id, hub) AS parent"
        )
        members = multi_block.selectExpr("set_id", "hub", "weight", "hub AS base").join(
            self._cores(variants), "set_id"
        )
        members, edges = self._connect(
            materialise_step(members, "members"), hub_edges, payloads
        )
        members, candidate_tiles = self._encircle(members, variants)
        tiles = self._tiles(
            self._blocks(members.unionByName(single_block.select(*members.columns)))
        )
        return union_all(
            [
                edges,
                self._compare(
                    union_all([tiles, *candidate_tiles]), payloads, as_stars=True
                ),
            ]
        )

    @property
    def _whole_texts(self) -> DataFrame:
        return self.texts.selectExpr(
            "set_id", "bigint(NULL) AS base", "binary(text) AS data"
        )

    def _families(self) -> DataFrame:
        """Assign each set with candidates a `hub`, the most central set it matches. Near-duplicates tend to share one."""
        hubs = self.matches.groupBy("set_id").agg(
            *named_aggregates(hub="max_by(hub, centrality)")
        )
        weight_expr = f"greatest(octet_length(text), {_MIN_TEXT_BYTES}) AS weight"
        sets = self.texts.selectExpr(
            "set_id", weight_expr, "bigint(NULL) AS base", f"{_NO_CORE}L AS core"
        )
        return hubs.join(sets, "set_id")

    def _blocks(self, members: DataFrame, seed: int = 0) -> DataFrame:
        """Hash-partition the sets of each hub and core into blocks of up to roughly `block_bytes`.

        `n_blocks` is null when they fit in a single block.
        """
        members = materialise_step(members, "members")
        sizes = members.groupBy("hub", "core").agg(
            ceil(F.sum("weight") / self.block_bytes).alias("n_blocks")
        )
        members = members.join(
            materialise_step(sizes.filter("n_blocks > 1"), "crowds"),
            ["hub", "core"],
            "left",
        )
        block_id = xxhash64(
            "hub", "core", pmod(xxhash64("set_id", lit(seed)), "n_blocks")
        )
        return materialise_step(members.withColumn("block", block_id), "blocks")

    def _against_hubs(self, blocks: DataFrame) -> DataFrame:
        """Delta-encode the sets in `blocks` against their hubs with `tiles.encode_variants`."""
        width, percent = self.width, self.percent
        tile_rows = blocks.selectExpr(
            "block AS low",
            "hub AS high",
            "stack(2, block, set_id, bigint(NULL), hub)",
            "base",
        )
        with_data = self._filled(
            tile_rows.toDF("low", "high", "block", "set_id", "base").distinct(),
            self._whole_texts,
        )
        tiles = with_data.groupBy("low", "high")
        return materialise_step(
            tiles.applyInArrow(
                lambda tile: encode_variants(tile, width, percent), VARIANTS_SCHEMA
            ),
            "variants",
        )

    def _cores(self, variants: DataFrame) -> DataFrame:
        """Assign each variant a `core`: the sets linked to its hub, the mutually unlinkable sets, or none.

        Among a hub's unlinked sets, a set's overlap is at most its shingle count minus its unique shingles. That bounds
        the size of the largest set it could link to among them, which is its `reach`.
        """
        unlinked = variants.filter("NOT is_linked")
        extras = unlinked.selectExpr(
            "hub", "set_id", "explode(extras) AS extra"
        ).groupBy("hub", "extra")
        unique_shingles = extras.agg(
            *named_aggregates(set_id="min(set_id)", owners="count(*)")
        ).filter("owners = 1")
        with_counts = unlinked.join(
            unique_shingles.groupBy("set_id").count(), "set_id", "left"
        )
        bounds = with_counts.selectExpr(
            "set_id",
            "hub",
            "n_shingles",
            f"{max_linkable_size('count', self.percent)} AS reach",
        )
        unlinkable = select_unlinkable_sets(bounds)
        core_expr = f"CASE WHEN is_linked THEN hub WHEN is_apart THEN {_SEPARATE_CORE_SQL} ELSE {_NO_CORE} END AS core"
        flagged = variants.join(
            unlinkable.selectExpr("set_id", "true AS is_apart"), "set_id", "left"
        )
        return flagged.selectExpr("set_id", core_expr)

    def _connect(
        self, members: DataFrame, edges: DataFrame, payloads: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Run rounds of within-block comparisons on oversized groups, and return the updated members and edges.

        A group is included while its sets with no core exceed one block. A connected component larger than a block
        becomes a core.
        """
        n_connected = edges.count()
        for seed in count(1):
            unassigned = members.filter(f"core = {_NO_CORE}").groupBy("hub")
            unassigned = unassigned.agg(
                *named_aggregates(n="count(*)", size="sum(weight)")
            )
            unassigned = materialise_step(
                unassigned.filter(f"size > {self.block_bytes}"), "loose"
            )
            if not (n_unassigned := unassigned.agg(F.sum("n")).first()[0]):
                return members, edges
            linkable = members.filter(f"core >= {_NO_CORE}")
            blocks = self._blocks(
                with_columns(
                    linkable.join(unassigned, "hub", "left_semi"), core=f"{_NO_CORE}L"
                ),
                seed,
            )
            tiles = blocks.selectExpr(
                "block AS low", "block AS high", "block", "set_id", "base"
            )
            labels = find_component_roots(
                union_all([edges, self._compare(tiles, payloads, as_stars=True)])
            )
            edges = labels.selectExpr("node", "root AS parent")
            labelled = members.join(
                labels.withColumnRenamed("node", "set_id"), "set_id", "left"
            )
            labelled = materialise_step(
                with_columns(labelled, root="coalesce(root, set_id)"), "members"
            )
            cores = (
                labelled.groupBy("root")
                .agg(*named_aggregates(size="sum(weight)"))
                .filter(f"size > {self.block_bytes}")
            )
            labelled = labelled.join(materialise_step(cores, "cores"), "root", "left")
            members = materialise_step(
                with_columns(labelled, core="nvl2(size, root, core)").select(
                    *members.columns
                ),
                "members",
            )
            n_previous = n_connected
            n_connected = labels.count()
            if n_connected - n_previous < _MIN_PROGRESS * n_unassigned:
                return members, edges

    def _encircle(
        self, members: DataFrame, variants: DataFrame
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Reassign the cores of unconnected sets using `build_candidate_tiles`, and return the members and those tiles.

        A group is included if its sets with no core still exceed one block.
        """
        unconnected = members.filter(f"core <= {_NO_CORE}")
        size_aggs = named_aggregates(
            n_blocks=f"sum(weight) / {self.block_bytes}",
            loose=f"sum(weight) FILTER (WHERE core = {_NO_CORE})",
        )
        oversized = materialise_step(
            unconnected.groupBy("hub")
            .agg(*size_aggs)
            .filter(f"loose > {self.block_bytes}"),
            "loose",
        )
        if oversized.isEmpty():
            return members, []
        sets = unconnected.join(oversized, "hub").join(
            variants.select("set_id", "n_shingles", "extras"), "set_id"
        )
        separable, tiles = build_candidate_tiles(
            materialise_step(sets, "unconnected"), self.percent, self.block_bytes
        )
        flagged = members.join(oversized, "hub", "left").join(
            separable.select("set_id", "pivot"), "set_id", "left"
        )
        core_expr = f"IF(loose IS NULL OR core > {_NO_CORE}, core, nvl2(pivot, {_SEPARATE_CORE_SQL}, {_NO_CORE}))"
        return with_columns(flagged, core=core_expr).select(*members.columns), [tiles]

    def _tiles(self, blocks: DataFrame) -> DataFrame:
        """Replicate each set to every block on the opposite side of its posting lists, except those in its own core."""
        join_keys = ["list", "is_probe", "core"]
        postings = materialise_step(
            self.matches.join(blocks, "set_id").select(
                *join_keys, "block", "set_id", "base"
            ),
            "placed",
        )
        opposite = postings.selectExpr(
            "list", "NOT is_probe AS is_probe", "core AS other_core", "block AS other"
        )
        candidate_blocks = (
            postings.select(join_keys)
            .distinct()
            .join(opposite.distinct(), ["list", "is_probe"])
        )
        candidate_blocks = materialise_step(
            candidate_blocks.filter(f"core = {_NO_CORE} OR core != other_core"),
            "offers",
        )
        tile_keys = ("least(block, other) AS low", "greatest(block, other) AS high")
        return (
            postings.join(candidate_blocks, join_keys)
            .selectExpr(*tile_keys, "block", "set_id", "base")
            .distinct()
        )

    @staticmethod
    def _filled(tiles: DataFrame, payloads: DataFrame) -> DataFrame:
        """Join tile rows to their `data` and repartition across all tasks, since even small tiles can be expensive."""
        renamed = payloads.withColumnsRenamed({"set_id": "offered", "base": "against"})
        joined = tiles.join(
            renamed, expr("set_id = offered AND base <=> against")
        ).drop("offered", "against")
        return joined.repartition(
            get_shuffle_partitions(tiles.sparkSession), "low", "high"
        )

    def _compare(
        self, tiles: DataFrame, payloads: DataFrame, as_stars: bool
    ) -> DataFrame:
        width = self.width
        percent = self.percent
        tiles = materialise_step(tiles, "tiles")
        bases = (
            tiles.filter("base IS NOT NULL")
            .selectExpr("low", "high", "base AS set_id")
            .distinct()
        )
        grouped = self._filled(union_all([tiles, bases]), payloads).groupBy(
            "low", "high"
        )
        return grouped.applyInArrow(
            lambda tile: compute_tile_links(tile, width, percent, as_stars),
            LINKS_SCHEMA,
        )
