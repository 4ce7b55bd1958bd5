"""A generalised suffix automaton over the words of benchmark items.

The automaton accepts every contiguous word sequence of every item, using at most two states per
word (Blumer et al., "Complete inverted files for efficient text retrieval and analysis", 1987).
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hustings.llm.words import find_true_runs

_ROOT = 0
_NONE = -1


class SuffixAutomaton:
    """Matches item *windows*: n-grams of ``window_size`` words, or the whole item if it is shorter."""

    def __init__(
        self, items: Iterable[tuple[str | None, Sequence[bytes]]], window_size: int
    ) -> None:
        word_to_id: dict[bytes, int] = {}
        encoded_items = [
            (name, [word_to_id.setdefault(word, len(word_to_id)) for word in words])
            for name, words in items
            if words
        ]
        self._vocabulary = pa.array(word_to_id.keys(), pa.large_binary())
        self._shortest = min(
            [window_size, *(len(tokens) for _, tokens in encoded_items)]
        )
        self._longest = array("i", [0])
        self._suffix = array("i", [_NONE])
        edges: list[dict[int, int]] = [{}]
        for _, tokens in encoded_items:
            state = _ROOT
            for token in tokens:
                state = self._extend(edges, state, token)
        # A flat transition table uses a third of the memory of one table per state.
        self._edges = {
            state * len(word_to_id) + token: target
            for state, transitions in enumerate(edges)
            for token, target in transitions.items()
        }
        self._window = window_size
        self._items: dict[int, list[str | None]] = {}
        for name, tokens in encoded_items:
            for state in set(self._window_states(edges, tokens)):
                self._items.setdefault(state, []).append(name)
        self._nearest_window = array("i", [_NONE]) * len(edges)
        for state in sorted(range(1, len(edges)), key=self._longest.__getitem__):
            suffix_match = self._nearest_window[self._suffix[state]]
            self._nearest_window[state] = (
                state if state in self._items else suffix_match
            )

    def tokens(self, words: pa.Array) -> np.ndarray:
        """Return the token id of each word, negative for out-of-vocabulary words."""
        return pc.index_in(words, self._vocabulary).fill_null(_NONE).to_numpy()

    def occurrences(self, tokens: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, state)`` for every window match, ordered by end position.

        An out-of-vocabulary word resets the automaton to the root, so only runs of known words that
        are long enough to contain a window are scanned.
        """
        starts, ends = find_true_runs(tokens != _NONE)
        has_min_length = ends - starts >= self._shortest
        for start, end in zip(
            starts[has_min_length].tolist(), ends[has_min_length].tolist()
        ):
            yield from self._stream(tokens[start:end].tolist(), start)

    def items(self, states: Iterable[int]) -> set[str]:
        """Return the names of the items containing the windows matched at ``states``."""
        return {
            name for state in states for name in self._items[state] if name is not None
        }

    def _stream(self, tokens: list[int], offset: int) -> Iterator[tuple[int, int, int]]:
        """Yield window matches by tracking the longest item substring ending at each token."""
        edges = self._edges
        suffix_links = self._suffix
        max_lengths = self._longest
        vocab = self._vocabulary
        stride, state, match_length = len(vocab), _ROOT, 0
        for end, token in enumerate(tokens, offset + 1):
            while (target := edges.get(state * stride + token)) is None:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state, match_length = target, match_length + 1
            window_state = self._nearest_window[state]
            while window_state != _NONE:
                length = min(max_lengths[window_state], self._window)
                if length <= match_length:
                    yield end - length, end, window_state
                window_state = self._nearest_window[suffix_links[window_state]]

    def _window_states(
        self, edges: list[dict[int, int]], tokens: list[int]
    ) -> Iterator[int]:
        length = min(self._window, len(tokens))
        state = _ROOT
        for end, token in enumerate(tokens, 1):
            state = edges[state][token]
            while self._longest[self._suffix[state]] >= length:
                state = self._suffix[state]
            if end >= length:
                yield state

    def _extend(self, edges: list[dict[int, int]], last: int, token: int) -> int:
        """Return the state reached by appending ``token`` to state ``last``, creating it if needed."""
        if token in edges[last]:
            return self._exact_target(edges, last, token)
        state = self._add_state(edges, {}, self._longest[last] + 1, _ROOT)
        while last != _NONE and token not in edges[last]:
            edges[last][token] = state
            last = self._suffix[last]
        if last != _NONE:
            self._suffix[state] = self._exact_target(edges, last, token)
        return state

    def _exact_target(
        self, edges: list[dict[int, int]], source: int, token: int
    ) -> int:
        """Return an edge's target state, cloning it first if it also represents longer substrings."""
        target = edges[source][token]
        length = self._longest[source] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(
            edges, dict(edges[target]), length, self._suffix[target]
        )
        self._suffix[target] = clone
        while source != _NONE and edges[source].get(token) == target:
            edges[source][token] = clone
            source = self._suffix[source]
        return clone

    def _add_state(
        self,
        edges: list[dict[int, int]],
        transitions: dict[int, int],
        length: int,
        suffix_link: int,
    ) -> int:
        edges.append(transitions)
        self._longest.append(length)
        self._suffix.append(suffix_link)
        return len(edges) - 1
