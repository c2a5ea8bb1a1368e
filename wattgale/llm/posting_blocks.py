"""One shard of a lexical index, with geometrically blocked posting lists (after Bruch et al., 2024).

A document is a sparse vector of integer impacts, whose coordinates are the shard's terms by descending frequency. Each
posting list is clustered into blocks of similar documents, and a block's summary is their element-wise maximum.

A search finds each document through the posting list of the rarest query term it contains. A list's summaries therefore
need only the coordinates up to its own, so the longest lists have the shortest summaries. Summaries are quantised to a
byte by rounding up, and rare coordinates are max-pooled into shared cells, so the dot product of a query and a summary
is an upper bound.
"""

from dataclasses import dataclass

import numpy as np

from wattgale.llm.tasks import concat_ranges, sizes_to_offsets

MAX_IMPACT = 10**6
SUMMARY_CELLS = 1024

_QUANTISATION_STEP = -(-MAX_IMPACT // 255)


def _to_summary_cells(coordinates: np.ndarray) -> np.ndarray:
    """Map coordinates to summary cells. Coordinates beyond the end of the summary wrap around in its second half."""
    half = SUMMARY_CELLS // 2
    return np.where(coordinates < half, coordinates, half + coordinates % half)


def _assign_clusters(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Assign each point to its nearest centroid in a single k-means step, using evenly spaced points as centroids."""
    points = points.astype(np.float32)
    centroids = points[np.arange(n_clusters) * len(points) // n_clusters]
    return (points @ centroids.T - (centroids * centroids).sum(axis=1) / 2).argmax(
        axis=1
    )


@dataclass(frozen=True)
class Shard:
    """An index shard as flat arrays, with documents numbered from 0. Each `*_bounds` holds offsets into the next field."""

    term_ids: np.ndarray
    top_impacts: np.ndarray
    vector_bounds: np.ndarray
    coordinates: np.ndarray
    impacts: np.ndarray
    list_bounds: np.ndarray
    members: np.ndarray
    list_block_bounds: np.ndarray
    block_sizes: np.ndarray
    summary_bounds: np.ndarray
    summaries: np.ndarray

    @classmethod
    def build(
        cls,
        doc_indices: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        block_size: int,
    ) -> "Shard":
        """Build a shard from postings sorted by document.

        Posting lists shorter than half a block get no summary, as reading one costs as much as scoring the documents.
        """
        term_ids, term_indices, doc_freqs = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        frequency_order = np.argsort(-doc_freqs, kind="stable")
        coordinates = np.argsort(frequency_order)[term_indices]
        posting_order = np.argsort(coordinates, kind="stable")
        list_bounds = sizes_to_offsets(doc_freqs[frequency_order])
        members = doc_indices[posting_order]
        doc_vectors = np.zeros((doc_indices[-1] + 1, SUMMARY_CELLS), np.uint8)
        quantised_impacts = (-(-impacts // _QUANTISATION_STEP)).astype(np.uint8)
        np.maximum.at(
            doc_vectors.ravel(),
            doc_indices * SUMMARY_CELLS + _to_summary_cells(coordinates),
            quantised_impacts,
        )

        block_sizes = [np.zeros(0, int)] * len(term_ids)
        summaries = [np.zeros(0, np.uint8)] * len(term_ids)
        for coordinate in range(np.count_nonzero(2 * doc_freqs >= block_size)):
            posting_list = members[
                list_bounds[coordinate] : list_bounds[coordinate + 1]
            ]
            list_vectors = doc_vectors[posting_list, : coordinate + 1]
            clusters = _assign_clusters(
                list_vectors, -(-len(posting_list) // block_size)
            )
            order = np.argsort(clusters, kind="stable")
            posting_list[:], block_sizes[coordinate] = (
                posting_list[order],
                np.unique_counts(clusters).counts,
            )
            blocks = np.split(
                list_vectors[order], block_sizes[coordinate].cumsum()[:-1]
            )
            summaries[coordinate] = np.concatenate(
                [block.max(axis=0) for block in blocks]
            )
        return cls(
            term_ids=term_ids[frequency_order],
            top_impacts=np.maximum.reduceat(impacts[posting_order], list_bounds[:-1]),
            vector_bounds=sizes_to_offsets(np.bincount(doc_indices)),
            coordinates=coordinates,
            impacts=impacts,
            list_bounds=list_bounds,
            members=members,
            list_block_bounds=sizes_to_offsets([len(sizes) for sizes in block_sizes]),
            block_sizes=np.concatenate(block_sizes),
            summary_bounds=sizes_to_offsets([len(cells) for cells in summaries]),
            summaries=np.concatenate(summaries),
        )


class ShardSearcher:
    """Runs top-k queries against a shard, one at a time. A query is distinct term ids with non-negative weights."""

    def __init__(self, shard: Shard, k: int):
        self._shard, self._k = shard, k
        self._by_id = np.argsort(shard.term_ids)
        self._sorted_ids = shard.term_ids[self._by_id]
        self._weights = np.zeros(len(shard.term_ids), np.int64)
        self._asked = np.zeros(0, int)

    def guess(
        self, term_ids: np.ndarray, weights: np.ndarray, floor: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Approximate the top `k` from a few documents with the rarest query terms, to seed the threshold for `best`."""
        offsets = self._shard.list_bounds
        rarest_first = self._ask(term_ids, weights)[::-1]
        candidate_counts = np.diff(
            np.minimum(
                sizes_to_offsets(offsets[rarest_first + 1] - offsets[rarest_first]),
                4 * self._k,
            )
        )
        candidates = np.unique(
            self._shard.members[concat_ranges(offsets[rarest_first], candidate_counts)]
        )
        return self._top(candidates, self.scores(candidates), floor)

    def best(
        self, term_ids: np.ndarray, weights: np.ndarray, floor: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact top `k` documents scoring at least `floor` and their scores, breaking ties by lowest index."""
        query_coordinates = self._ask(term_ids, weights)
        upper_bounds = np.cumsum(
            self._weights[query_coordinates]
            * self._shard.top_impacts[query_coordinates]
        )
        is_unscored = np.ones(len(self._shard.vector_bounds), bool)
        top_docs = scores = np.zeros(0, np.int64)
        for n_terms in range(len(query_coordinates), 0, -1):
            if upper_bounds[n_terms - 1] < floor:
                break
            candidates = self._in_promising_blocks(query_coordinates[:n_terms], floor)
            if len(candidates := candidates[is_unscored[candidates]]):
                is_unscored[candidates] = False
                top_docs, scores = self._top(
                    np.append(top_docs, candidates),
                    np.append(scores, self.scores(candidates)),
                    floor,
                )
                floor = scores[-1] if len(scores) == self._k else floor
        return top_docs, scores

    def scores(self, doc_indices: np.ndarray) -> np.ndarray:
        """Compute the exact scores of the given documents for the current query."""
        shard = self._shard
        sizes = shard.vector_bounds[doc_indices + 1] - shard.vector_bounds[doc_indices]
        posting_indices = concat_ranges(shard.vector_bounds[doc_indices], sizes)
        products = (
            self._weights[shard.coordinates[posting_indices]]
            * shard.impacts[posting_indices]
        )
        return np.add.reduceat(products, sizes_to_offsets(sizes)[:-1])

    def _ask(self, term_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Set the current query and return the sorted coordinates of its terms that occur in the shard."""
        positions = np.minimum(
            np.searchsorted(self._sorted_ids, term_ids), len(self._sorted_ids) - 1
        )
        is_known = self._sorted_ids[positions] == term_ids
        self._weights[self._asked] = 0
        self._weights[self._by_id[positions[is_known]]] = weights[is_known]
        self._asked = np.sort(self._by_id[positions[is_known]])
        return self._asked

    def _in_promising_blocks(self, coordinates: np.ndarray, floor: int) -> np.ndarray:
        """Return the last coordinate's posting list, pruning blocks whose upper bound on `coordinates` is below `floor`."""
        shard = self._shard
        offset_slice = slice(coordinates[-1], coordinates[-1] + 2)
        posting_list = shard.members[slice(*shard.list_bounds[offset_slice])]
        if not len(
            block_sizes := shard.block_sizes[
                slice(*shard.list_block_bounds[offset_slice])
            ]
        ):
            return posting_list
        summaries = shard.summaries[slice(*shard.summary_bounds[offset_slice])].reshape(
            len(block_sizes), -1
        )
        upper_bounds = (
            summaries[:, _to_summary_cells(coordinates)]
            @ self._weights[coordinates]
            * _QUANTISATION_STEP
        )
        return posting_list[np.repeat(upper_bounds >= floor, block_sizes)]

    def _top(
        self, doc_indices: np.ndarray, scores: np.ndarray, floor: int
    ) -> tuple[np.ndarray, np.ndarray]:
        doc_indices = doc_indices[scores >= floor]
        scores = scores[scores >= floor]
        top_positions = np.lexsort((doc_indices, -scores))[: self._k]
        return doc_indices[top_positions], scores[top_positions]
