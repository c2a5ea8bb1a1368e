"""Per-tile tasks of a similarity join: compare a tile's texts, or delta-encode them against their hub.

Each row of a tile has a `set_id` and `data`. `data` holds the full text or, if `base` is set, a delta against that
set's text: a Zstandard frame with the base as its dictionary. Bases are included in full, in rows with a null `block`.
"""

import numpy as np
import pyarrow as pa
import zstandard

from wattgale.llm.components import find_local_roots
from wattgale.llm.shingles import compute_shingle_hash_sets, count_shared_shingles
from wattgale.llm.tasks import sizes_to_offsets

LINKS_SCHEMA = "node BIGINT, parent BIGINT, similarity DOUBLE"
VARIANTS_SCHEMA = "set_id BIGINT, hub BIGINT, data BINARY, n_shingles BIGINT, is_linked BOOLEAN, extras ARRAY<BIGINT>"


def _build_zstd_dictionary(text: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(text, zstandard.DICT_TYPE_RAWCONTENT)


def _split_tile(tile: pa.Table) -> tuple[pa.Table, dict[int, bytes]]:
    """Split a tile into its member rows, sorted by id, and its base texts, keyed by id."""
    bases = tile.filter(tile["block"].is_null())
    members = tile.filter(tile["block"].is_valid()).sort_by("set_id")
    return members, dict(zip(bases["set_id"].to_pylist(), bases["data"].to_pylist()))


def compute_tile_links(
    tile: pa.Table, shingle_size: int, threshold_pct: int, as_stars: bool
) -> pa.Table:
    """Return the edges between a tile's two blocks with a Jaccard similarity of at least `threshold_pct` percent.

    With `as_stars`, return star graphs with the same connected components and at most one parent edge per set.
    """
    tile, bases = _split_tile(tile)
    decoders = {
        base: zstandard.ZstdDecompressor(_build_zstd_dictionary(text)).decompress
        for base, text in bases.items()
    }
    texts = [
        decoders.get(base, bytes)(data)
        for base, data in zip(tile["base"].to_pylist(), tile["data"].to_pylist())
    ]
    ids = tile["set_id"].to_numpy()
    block = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[block_col][0].as_py())
        for block_col in ("low", "high")
    )
    n_shared, sizes = count_shared_shingles(
        pa.array(texts, pa.binary()), shingle_size, left, right
    )
    union_sizes = sizes[left, None] + sizes[right] - n_shared
    is_candidate = (left[:, None] < right) | (block[left, None] != block[right])
    row, column = np.nonzero(
        is_candidate & (100 * n_shared >= threshold_pct * union_sizes)
    )
    node = np.maximum(left[row], right[column])
    parent = np.minimum(left[row], right[column])
    if as_stars:
        roots = find_local_roots(len(ids), node, parent)
        node = np.flatnonzero(roots != np.arange(len(ids)))
        parent = roots[node]
        similarity = pa.nulls(len(node), pa.float64())
    else:
        similarity = n_shared[row, column] / union_sizes[row, column]
    return pa.table(
        {"node": ids[node], "parent": ids[parent], "similarity": similarity}
    )


def encode_variants(tile: pa.Table, shingle_size: int, threshold_pct: int) -> pa.Table:
    """Delta-encode each full text in a tile against the tile's only base, the `hub`.

    `data` is the delta from the hub. `extras` holds the hashes of the shingles missing from the hub, and is populated
    only for texts whose similarity to the hub is below the threshold.
    """
    tile, bases = _split_tile(tile)
    [(hub_id, hub_text)], member_texts = bases.items(), tile["data"].to_pylist()
    texts = pa.array([hub_text, *member_texts], pa.binary())
    n_shared, sizes = count_shared_shingles(
        texts, shingle_size, np.arange(1), np.arange(1, len(texts))
    )
    is_linked = 100 * n_shared[0] >= threshold_pct * (
        sizes[0] + sizes[1:] - n_shared[0]
    )
    hashes, counts = compute_shingle_hash_sets(texts, shingle_size)
    is_extra = np.repeat(np.append(False, ~is_linked), counts) & ~np.isin(
        hashes, hashes[: counts[0]]
    )
    offsets = sizes_to_offsets(is_extra)[sizes_to_offsets(counts)[1:]].astype(np.int32)
    compress = zstandard.ZstdCompressor(
        dict_data=_build_zstd_dictionary(hub_text)
    ).compress
    return pa.table(
        {
            "set_id": tile["set_id"],
            "hub": np.full(len(tile), hub_id),
            "data": pa.array(map(compress, member_texts), pa.binary()),
            "n_shingles": sizes[1:],
            "is_linked": is_linked,
            "extras": pa.ListArray.from_arrays(
                offsets, hashes[is_extra].view(np.int64)
            ),
        }
    )
