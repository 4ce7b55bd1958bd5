"""A table-driven Aho-Corasick automaton for vectorised matching of vocabulary pieces."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_LANE_BYTES = 256


class PieceAutomaton:
    """Finds all vocabulary pieces that end at each position in a text.

    ``scores[n, state]`` is the score of the piece of ``n + 1`` characters that ends at ``state``,
    or negative infinity if there is none. The automaton consumes UTF-8 one nibble at a time, so
    each state has sixteen transitions regardless of alphabet size.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        piece_hex = {piece: piece.encode().hex() for piece in scores}
        prefixes = {
            digits[:n] for digits in piece_hex.values() for n in range(len(digits) + 1)
        }
        state_ids = {prefix: state for state, prefix in enumerate(sorted(prefixes))}
        depths, parents, digits = np.array(
            [
                (len(prefix), state_ids[prefix[:-1]], int(prefix[-1:] or "0", 16))
                for prefix in state_ids
            ]
        ).T
        self.scores = np.full(
            (max(map(len, scores)), len(state_ids)), -np.inf, np.float32
        )
        for piece, score in scores.items():
            self.scores[len(piece) - 1, state_ids[piece_hex[piece]]] = score
        self._moves = np.zeros((len(state_ids), 16), np.int32)
        self._longest_bytes = int(depths.max()) // 2
        for depth in range(1, depths.max() + 1):
            level = np.flatnonzero(depths == depth)
            # Each parent still has the transitions of its longest proper suffix, so following them
            # gives the child's suffix link.
            suffix_links = self._moves[parents[level], digits[level]]
            self._moves[parents[level], digits[level]] = level
            self._moves[level] = self._moves[suffix_links]
            self.scores[:, level] = np.maximum(
                self.scores[:, level], self.scores[:, suffix_links]
            )

    def states(self, content: np.ndarray) -> np.ndarray:
        """Return the state after each byte of ``content``, which must not be empty.

        A state depends on at most as many bytes as the longest piece has, so the text is scanned
        in parallel lanes, each overlapping the previous one by that many bytes.
        """
        overlap = self._longest_bytes
        padded = np.pad(content, (overlap, -len(content) % _LANE_BYTES))
        lanes = sliding_window_view(padded, overlap + _LANE_BYTES)[
            ::_LANE_BYTES
        ].T.copy()
        states = np.empty(lanes.shape, np.int32)
        state = np.zeros(lanes.shape[1], np.int32)
        for step, (high_nibble, low_nibble) in enumerate(zip(lanes >> 4, lanes & 15)):
            mid_state = self._moves.take(state << 4 | high_nibble)
            states[step] = state = self._moves.take(mid_state << 4 | low_nibble)
        return states[overlap:].T.ravel()[: len(content)]
