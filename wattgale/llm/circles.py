"""Prune candidate pairs by finding variants of a hub that cannot link to each other, or only within small groups.

A variant's `extras` are the shingles missing from its hub. An extra is private if no other variant has it, and rare if
the variants that have it (its candidate group, or `circle`) fit in one block. Pages generated from one template and
long lists of names have few private extras but many rare ones. Two such pages can link only if they share a candidate
group, so each is compared within its few groups instead of against every block of its hub's variants.
"""

from pyspark.sql import DataFrame

from wattgale.functions.columns import named_aggregates, with_columns
from wattgale.llm.frames import materialise_step

# Groups share a tile if at least this many of them fit in a block. Packing larger groups would skew tile sizes.
_GROUPS_PER_BLOCK = 16


def max_linkable_size(n_unshared: str, percent: int) -> str:
    """Return SQL for the largest size a set can have and still link to a set of size `n_shingles`.

    `n_unshared` is a SQL expression for how many of those shingles it lacks; `percent` is the Jaccard threshold.
    """
    return f"{100 + percent} * (n_shingles - coalesce({n_unshared}, 0)) DIV {percent} - n_shingles"


def select_unlinkable_sets(sets: DataFrame) -> DataFrame:
    """Select sets whose size is at least their hub's `pivot` and whose maximum linkable size (`reach`) is below it.

    Within a hub, every selected set is larger than the `reach` of the others. Any pivot gives a correct result; the
    median is used because it works for most sets.
    """
    eligible = materialise_step(sets.filter("reach < n_shingles"), "aloof")
    pivots = eligible.groupBy("hub").agg(
        *named_aggregates(
            pivot="approx_percentile((reach + 1 + n_shingles) DIV 2, 0.5)"
        )
    )
    return eligible.join(materialise_step(pivots, "pivots"), "hub").filter(
        "reach < pivot AND pivot <= n_shingles"
    )


def _assign_candidate_groups(sets: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per set and candidate group (`circle`), with the group's `size` and its `count` of extras."""
    extras = sets.selectExpr("hub", "set_id", "weight", "explode(extras) AS extra")
    aggs = named_aggregates(
        circle="bit_xor(xxhash64(set_id))",
        size="sum(weight)",
        is_private="count(*) = 1",
    )
    rare = materialise_step(
        extras.groupBy("hub", "extra")
        .agg(*aggs)
        .filter(f"is_private OR size <= {block_bytes}"),
        "rare",
    )
    grouped = extras.join(rare, ["hub", "extra"]).groupBy(
        "set_id", "hub", "weight", "circle", "size", "is_private"
    )
    return materialise_step(grouped.count(), "circles")


def _tiles(memberships: DataFrame, block_bytes: int) -> DataFrame:
    """Pack whole groups into single-block tiles, each holding one large group or about half a block of small ones."""
    counts = memberships.groupBy("hub").agg(
        *named_aggregates(n_tiles=f"ceil(2 * sum(weight) / {block_bytes})")
    )
    tile_key = (
        f"IF(size * {_GROUPS_PER_BLOCK} > {block_bytes}, circle, pmod(circle, n_tiles))"
    )
    assigned = with_columns(
        memberships.join(materialise_step(counts, "counts"), "hub"),
        block=f"xxhash64('circles', hub, {tile_key})",
    )
    return assigned.selectExpr(
        "block AS low", "block AS high", "block", "set_id", "hub AS base"
    ).distinct()


def build_candidate_tiles(
    sets: DataFrame, percent: int, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return a subset of the materialised `sets`, and tiles that cover every linked same-hub pair in that subset.

    `sets` has the columns `set_id`, `hub`, `weight`, `n_shingles`, `extras` and `n_blocks`. A set is assigned to its
    groups' tiles only if its private extras alone cannot rule out a link, and it has fewer groups than the `n_blocks`
    it would otherwise be compared against.
    """
    memberships = _assign_candidate_groups(sets, block_bytes)
    count_aggs = named_aggregates(
        n_rare="sum(count)",
        n_private="sum(count) FILTER (WHERE is_private)",
        n_circles="count_if(NOT is_private)",
    )
    sets_with_bounds = with_columns(
        sets.drop("extras").join(
            memberships.groupBy("set_id").agg(*count_aggs), "set_id"
        ),
        reach=max_linkable_size("IF(n_circles < n_blocks, n_rare, n_private)", percent),
        private_reach=max_linkable_size("n_private", percent),
    )
    selected = select_unlinkable_sets(sets_with_bounds)
    candidates = memberships.filter("NOT is_private").join(
        selected.filter("private_reach >= pivot"), "set_id", "left_semi"
    )
    return selected, _tiles(candidates, block_bytes)
