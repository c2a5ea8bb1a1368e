"""A generalised suffix automaton (Blumer et al., 1985) for matching n-grams from many word sequences in a stream."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain

import numpy as np

from wattgale.llm.tasks import sizes_to_offsets


def _build_states(
    items: Iterable[Sequence[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Build the states incrementally and return their transitions, maximum substring lengths and suffix links."""
    transitions = [{}]
    max_lengths = [0]
    suffix_links = [-1]

    def add_state(length: int, suffix_link: int, edges: dict[int, int]) -> int:
        transitions.append(edges)
        max_lengths.append(length)
        suffix_links.append(suffix_link)
        return len(suffix_links) - 1

    def extend(last: int, symbol: int) -> int:
        new_state = (
            None
            if symbol in transitions[last]
            else add_state(max_lengths[last] + 1, 0, {})
        )
        while last >= 0 and symbol not in transitions[last]:
            transitions[last][symbol], last = new_state, suffix_links[last]
        if last < 0:
            return new_state
        target = suffix = transitions[last][symbol]
        if max_lengths[target] > max_lengths[last] + 1:
            suffix = suffix_links[target] = add_state(
                max_lengths[last] + 1, suffix_links[target], transitions[target].copy()
            )
            while last >= 0 and transitions[last][symbol] == target:
                transitions[last][symbol], last = suffix, suffix_links[last]
        if new_state is None:
            return suffix
        suffix_links[new_state] = suffix
        return new_state

    for item in items:
        state = 0
        for symbol in item:
            state = extend(state, symbol)
    return transitions, max_lengths, [0, *suffix_links[1:]]


def _downcast(numbers: Iterable[int]) -> np.ndarray:
    values = np.fromiter(numbers, np.int64)
    return values.astype(np.min_scalar_type(values.max(initial=0)))


class SuffixAutomaton:
    """Recognises every word-level substring of a set of items. Backed by flat `arrays`, which may be memory-mapped.

    A state represents the substrings that share the same end positions: the suffixes of its longest substring that are
    longer than any substring of its suffix link's target. Each item has its own window size n, which defines its
    n-grams. Each distinct n-gram is stored as an output of its state (a "note" in the array keys), so following suffix
    links finds all n-grams that end at a given stream position.
    """

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self.arrays = arrays
        self._views = {name: memoryview(values) for name, values in arrays.items()}

    @classmethod
    def build(
        cls, items: Sequence[Sequence[int]], window_sizes: Sequence[int]
    ) -> "SuffixAutomaton":
        """Build an automaton from sequences of word ids, with one window size per sequence."""
        transitions, max_lengths, suffix_links = _build_states(items)
        arrays = {
            "move_bounds": _downcast(
                sizes_to_offsets([len(edges) for edges in transitions])
            ),
            "symbols": _downcast(chain.from_iterable(map(sorted, transitions))),
            "targets": _downcast(
                edges[symbol] for edges in transitions for symbol in sorted(edges)
            ),
            "longest": _downcast(max_lengths),
            "link": _downcast(suffix_links),
        }
        del transitions
        walk = cls(arrays)._walk
        occurrences = (
            (state, window_size, item_index)
            for item_index, (item, window_size) in enumerate(
                zip(items, window_sizes, strict=True)
            )
            for state, length in walk(item, window_size)
            if length == window_size
        )
        entries = np.unique(np.fromiter(occurrences, np.dtype((np.int64, 3))), axis=0)
        output_starts = np.flatnonzero(
            np.diff(entries[:, :2], axis=0, prepend=-1).any(axis=1)
        )
        n_outputs = np.bincount(
            entries[output_starts, 0], minlength=len(suffix_links)
        ).tolist()
        output_links = [0] * len(suffix_links)
        for state in sorted(range(1, len(suffix_links)), key=max_lengths.__getitem__):
            output_links[state] = (
                state if n_outputs[state] else output_links[suffix_links[state]]
            )
        output_arrays = {
            "noted": output_links,
            "note_bounds": sizes_to_offsets(n_outputs),
            "windows": entries[output_starts, 1],
            "item_bounds": np.append(output_starts, len(entries)),
            "items": entries[:, 2],
        }
        return cls(
            arrays | {name: _downcast(values) for name, values in output_arrays.items()}
        )

    def _walk(
        self, stream: Iterable[int], limit: float = float("inf")
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word, capped at `limit` words."""
        names = ("move_bounds", "symbols", "targets", "longest", "link")
        offsets, symbols, targets, max_lengths, suffix_links = map(
            self._views.get, names
        )

        def get_next_state(state: int, symbol: int) -> int:
            index = bisect_left(
                symbols, symbol, offsets[state], end := offsets[state + 1]
            )
            return targets[index] if index < end and symbols[index] == symbol else 0

        state = length = 0
        for symbol in stream:
            while (target := get_next_state(state, symbol)) == 0 and state:
                state = suffix_links[state]
                length = max_lengths[state]
            state, length = target, min(length + 1, limit) if target else 0
            if state and length == max_lengths[suffix_links[state]]:
                state = suffix_links[state]
            yield state, length

    def matches(self, stream: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, end, length of the longest match ending there, output id) for each n-gram occurrence."""
        output_links, offsets, window_sizes, suffix_links = map(
            self._views.get, ("noted", "note_bounds", "windows", "link")
        )
        for end, (state, length) in enumerate(self._walk(stream), 1):
            while state := output_links[state]:
                for output_id in range(offsets[state], offsets[state + 1]):
                    if window_sizes[output_id] <= length:
                        yield end - window_sizes[output_id], end, length, output_id
                state = suffix_links[state]

    def items_of(self, output_id: int) -> list[int]:
        """Return the indices of the items that the output's n-gram belongs to."""
        return self._views["items"][
            slice(*self._views["item_bounds"][output_id : output_id + 2])
        ].tolist()
