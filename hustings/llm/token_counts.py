"""Count the tokens of a unigram tokenizer without materializing them.

An automaton finds the pieces that end at each character. A position that no piece spans is a token
boundary in every segmentation, so the *segments* between such positions are searched independently.
"""

from __future__ import annotations

import functools
import math
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.piece_automaton import PieceAutomaton
from hustings.llm.words import limit_arrow_batch_size, iter_text_slices

# These limit working memory and the number of vectorized steps. Neither affects the token counts.
WINDOW_CHARACTERS = 1 << 18
SHORT_STRETCH = 96

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


def count_tokens(documents: DataFrame, model: bytes) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, using a serialized SentencePiece ``model``.

    The model's pieces and scores are treated as a unigram vocabulary regardless of model type,
    and no BOS or EOS token is added. Null and empty texts have zero tokens. Duplicate rows and
    null ids are preserved, and other columns are ignored. There is no shuffle, and tasks receive
    about 500 bytes of lookup tables per vocabulary piece. Texts are never truncated, score ties
    go to the longest final piece, and empty input returns no rows.
    """
    counter = UnigramCounter(model)

    @F.arrow_udf("long")
    def count_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            [text.decode(errors="replace") for text in chunk]
            for chunk in iter_text_slices(texts)
        )
        return pa.array(
            [n for chunk in chunks for n in counter.count(chunk)], pa.int64()
        )

    limit_arrow_batch_size(documents.sparkSession)
    return documents.select("doc_id", count_batch("text").alias("n_tokens"))


class UnigramCounter:
    """Counts tokens with a Viterbi search that tracks a score and a count instead of backpointers.

    Score ties go to the segmentation with the longest final piece, as in SentencePiece and the
    ``tokenizers`` library. Scores are summed in double precision, matching ``tokenizers``;
    SentencePiece uses single precision, where rounding can produce spurious ties.
    """

    def __init__(self, model: bytes) -> None:
        self._tokenizer = tokenizer = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        piece_ids = range(tokenizer.get_piece_size())
        special_checks = (
            tokenizer.is_control,
            tokenizer.is_unknown,
            tokenizer.is_byte,
            tokenizer.is_unused,
        )
        scores = {
            tokenizer.id_to_piece(piece_id): tokenizer.get_score(piece_id)
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        self._spells_bytes = any(map(tokenizer.is_byte, piece_ids))
        self._unknown_score = np.float64(min(scores.values()) - _UNKNOWN_PENALTY)
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._pairs = {
            piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)
        }
        self._pieces = PieceAutomaton(scores)
        has_match = np.isfinite(self._pieces.scores)
        self._known = has_match[0].copy()
        self._reach = (
            has_match * np.arange(len(has_match), dtype=np.int16)[:, None]
        ).max(axis=0)

    def count(self, texts: Sequence[str]) -> list[int]:
        """Return the number of pieces in the best segmentation of each text."""
        normalized = [self._tokenizer.normalize(text) for text in texts]
        offsets = np.cumsum([0, *map(len, normalized)])
        token_offsets = np.zeros(len(offsets), np.int64)
        for start, window in self._windows("".join(normalized)):
            starts, counts = self._count_stretches(window, offsets - start)
            token_offsets += np.append(0, counts.cumsum())[
                np.searchsorted(starts, offsets - start)
            ]
        return np.diff(token_offsets).tolist()

    def _windows(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield ``(start, window)`` chunks of ``text``, split at positions no token can span."""

        def can_merge(pair: str) -> bool:
            return (
                pair in self._pairs
                or not self._spells_bytes
                and self._alphabet.isdisjoint(pair)
            )

        start = 0
        while start < len(text):
            end = start + WINDOW_CHARACTERS
            while end < len(text) and can_merge(text[end - 1 : end + 1]):
                end += 1
            yield start, text[start:end]
            start = end

    def _count_stretches(
        self, window: str, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's start and token count. Segments never cross the text ``offsets``."""
        utf8_bytes = np.frombuffer(window.encode(), np.uint8)
        char_ends = np.flatnonzero(np.append(utf8_bytes[1:] & 0xC0 != 0x80, True))
        states = self._pieces.states(utf8_bytes).take(char_ends)
        # Token count of each character in isolation. An unknown character is one token per byte with
        # byte fallback, and otherwise 0, because consecutive unknowns merge into a single token.
        tokens_per_char = self._known.take(states).astype(np.int8)
        if self._spells_bytes and not tokens_per_char.all():
            np.copyto(
                tokens_per_char,
                np.diff(char_ends, prepend=-1),
                where=tokens_per_char == 0,
            )
        positions = np.arange(len(window), dtype=np.int32)
        is_start = (
            np.minimum.accumulate((positions - self._reach.take(states))[::-1])[::-1]
            == positions
        )
        is_start[1:] &= tokens_per_char[1:] + tokens_per_char[:-1] > 0
        is_start[offsets[(offsets >= 0) & (offsets < len(window))]] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(window))
        counts = np.empty(len(starts), np.int64)
        short_ids = np.flatnonzero(lengths <= SHORT_STRETCH)
        short_ids = short_ids[
            np.argsort(-lengths[short_ids].astype(np.int16), kind="stable")
        ]
        counts[short_ids] = self._search_side_by_side(
            states, tokens_per_char, starts[short_ids], lengths[short_ids]
        )
        for long_id in np.flatnonzero(lengths > SHORT_STRETCH):
            span = slice(starts[long_id], starts[long_id] + lengths[long_id])
            counts[long_id] = self._search(
                states[span].tolist(), tokens_per_char[span].tolist()
            )
        return starts, counts

    def _search(self, states: Sequence[int], tokens_per_char: Sequence[int]) -> int:
        """Count one segment's tokens. ``paths[n]`` is the best path ending ``n`` characters back."""

        @functools.cache
        def get_matches(state: int) -> list[tuple[int, float]]:
            scores = self._pieces.scores[:, state].tolist()
            scores[0] = max(scores[0], float(self._unknown_score))
            return [
                (lookback, score)
                for lookback, score in enumerate(scores)
                if score > -math.inf
            ]

        paths = deque([(0.0, 0)], len(self._pieces.scores))
        in_unknown_run = False
        for i, (state, char_tokens) in enumerate(zip(states, tokens_per_char)):
            best_score, lookback = max(
                [(paths[n][0] + score, n) for n, score in get_matches(state) if n <= i]
            )
            paths.appendleft(
                (
                    best_score,
                    paths[lookback][1]
                    + (1 if lookback else char_tokens or not in_unknown_run),
                )
            )
            in_unknown_run = not (lookback or char_tokens)
        return paths[0][1]

    def _search_side_by_side(
        self,
        states: np.ndarray,
        tokens_per_char: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Run a vectorized ``_search`` over segments sorted longest first, one character per step."""
        counts = np.zeros(len(starts), np.int16)
        in_unknown_run = np.zeros(len(starts), bool)
        paths = deque(
            [(np.zeros(len(starts)), counts.copy())], len(self._pieces.scores)
        )
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            positions = starts[:num_active] + step
            active_states = states.take(positions).astype(np.intp)
            char_tokens = tokens_per_char.take(positions)
            best_score = np.full(num_active, -np.inf)
            prefix_count = np.zeros(num_active, np.int16)
            for piece_scores, (score, count) in islice(
                zip(self._pieces.scores, paths), 1, None
            ):
                candidate_score = score[:num_active] + piece_scores.take(active_states)
                prefix_count += (candidate_score >= best_score) * (
                    count[:num_active] - prefix_count
                )
                np.maximum(best_score, candidate_score, out=best_score)
            score, count = paths[0]
            char_score = np.maximum(
                self._pieces.scores[0].take(active_states), self._unknown_score
            )
            char_path_score = score[:num_active] + char_score
            use_char = char_path_score > best_score
            increment = np.maximum(char_tokens, ~in_unknown_run[:num_active])
            counts[:num_active] = np.where(
                use_char, count[:num_active] + increment, prefix_count + 1
            )
            paths.appendleft(
                (np.maximum(best_score, char_path_score), counts[:num_active].copy())
            )
            in_unknown_run = use_char & (char_tokens == 0)
        return counts
