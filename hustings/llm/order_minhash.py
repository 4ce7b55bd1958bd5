"""Order MinHash sketches of word sequences, and edit-distance verification of candidate pairs.

A sketch samples the shingles of a text with the lowest hashes and lists them in text order.
Repeated shingles are labelled with their occurrence number, so they are treated as distinct. Two
sketches match only if the texts share these shingles in the same order, so collisions track
edit similarity (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, product
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import xxhash

from hustings.llm.words import dictionary_encode_words, tokenize_batch

# Odd multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)

_HASHES_AT_ONCE = 1 << 17
_STRIP = 4096


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Similarity is the fraction of matching columns in the best word-level alignment of two texts,
    using only insertions and deletions. Near-duplicates score at least ``similarity``: at 0.8, one
    word in nine may be replaced, or one in five deleted. Moved passages do not match.

    Each shingle has ``shingle_words`` words; a shorter text is a single shingle. A sketch holds
    ``sampled`` shingles and a band combines ``sketches_per_band`` sketches. Texts are candidates
    if they collide in any of the ``bands``. With the defaults and randomly placed edits, recall at
    the threshold is over 99% for replacements and about 90% for deletions. More similar pairs are
    very rarely missed. Texts that share fewer than ``sampled`` shingles are never candidates.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sampled: int = 2
    sketches_per_band: int = 1
    bands: int = 48
    seed: int = 0

    def shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each shingle of ``word_hashes``, in order."""
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= _STEP
        return _mix_hashes(hashes)

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, using a different hash for each band."""
        occurrence_hashes = (_hash_with_occurrence(shingles) >> np.uint64(32)).astype(
            np.uint32
        )
        min_indices = np.empty(
            (len(self._permutations), min(self.sampled, len(shingles))), np.intp
        )
        batch_size = max(_HASHES_AT_ONCE // len(shingles), 1)
        for start in range(0, len(min_indices), batch_size):
            permuted = (
                self._permutations[start : start + batch_size] * occurrence_hashes
            )
            sketch_indices = np.arange(len(permuted))
            for positions in min_indices[start : start + batch_size].T:
                positions[:] = permuted.argmin(axis=1)
                permuted[sketch_indices, positions] = 0xFFFFFFFF
        min_indices.sort(axis=1)
        ordered = shingles[min_indices].reshape(self.bands, -1)
        return (
            (ordered * self._place_weights[:, : ordered.shape[1]])
            .sum(axis=1)
            .view(np.int64)
        )

    def max_edits(self, total_words: np.ndarray) -> np.ndarray:
        """Return the maximum indel distance between near-duplicates of this combined length."""
        edit_ratio = (1 - self.similarity) / (1 + self.similarity)
        return (total_words * edit_ratio + 1e-7).astype(np.int64)

    @property
    def max_broken_pairs(self) -> float:
        """Maximum number of a text's bigrams, per word, that a near-duplicate can be missing.

        A deletion breaks two bigrams, and an insertion breaks one.
        """
        return (1 - self.similarity) * max(2, 1 / self.similarity)

    @cached_property
    def _permutations(self) -> np.ndarray:
        shape = (self.bands * self.sketches_per_band, 1)
        return (
            np.random.default_rng([self.seed, 0]).integers(
                1 << 32, size=shape, dtype="u4"
            )
            | 1
        )

    @cached_property
    def _place_weights(self) -> np.ndarray:
        shape = (self.bands, self.sketches_per_band * self.sampled)
        return (
            np.random.default_rng([self.seed, 1]).integers(
                1 << 64, size=shape, dtype="u8"
            )
            | 1
        )


class TextSketch(NamedTuple):
    """Summary of a text for candidate filtering: its word count and its ``word_parities``."""

    node: int
    component: int
    size: int
    parities: bytes


def hash_words(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return the 64-bit word hashes of each text. A text with no words is hashed as one word."""
    words = tokenize_batch(texts)
    distinct, indices = dictionary_encode_words(words.values)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return [
        (
            word_hashes
            if len(word_hashes)
            else np.array([xxhash.xxh3_64_intdigest(text)], np.uint64)
        )
        for text, word_hashes in zip(texts, words.by_text(hashes[indices]))
    ]


def symbols(word_hashes: np.ndarray) -> np.ndarray:
    """Truncate word hashes to the 32-bit symbols used for alignment."""
    return word_hashes.astype(np.uint32)


def word_parities(word_hashes: np.ndarray) -> bytes:
    """Hash words into buckets, two to four per word, and return the parity of each bucket's count.

    An insertion or deletion flips one bit, so Hamming distance is a lower bound on edit distance.
    Repeated words are treated as distinct to keep the bound useful for repetitive texts. The bucket
    count is a power of two, so longer bitmaps can be XOR-folded to the width of shorter ones.
    """
    num_buckets = max(2 << len(word_hashes).bit_length(), 64)
    hashes = _hash_with_occurrence(symbols(word_hashes).astype(np.uint64)).view(
        np.int64
    )
    return np.packbits(
        np.bincount(hashes % num_buckets, minlength=num_buckets) & 1
    ).tobytes()


def within_edit_distance(
    first: Sequence[int], second: Sequence[int], max_edits: int
) -> bool:
    """Return whether two sequences differ by at most ``max_edits`` insertions and deletions.

    Such an alignment stays within a diagonal band. The band is computed in strips of columns, with
    each row of a strip packed into one integer (Hyyrö, "Bit-parallel LCS-length computation
    revisited", 2004), so memory stays linear even for long or repetitive texts.
    """
    length_diff = len(first) - len(second)
    if abs(length_diff) > max_edits:
        return False
    upper_band = (max_edits - length_diff) // 2
    lower_band = (max_edits + length_diff) // 2
    carries = [0] * len(first)
    lcs_length = 0
    for start in range(0, len(second), _STRIP):
        strip = second[start : start + _STRIP]
        width = len(strip)
        symbol_masks: dict[int, int] = {}
        for column, symbol in enumerate(strip):
            symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << column
        unmatched = full_mask = (1 << width) - 1
        for row in range(
            max(start - upper_band, 0), min(start + width + lower_band, len(first))
        ):
            matches = unmatched & symbol_masks.get(first[row], 0)
            if matches or carries[row]:
                total = unmatched + matches + carries[row]
                carries[row] = total >> width
                unmatched = total & full_mask | unmatched ^ matches
        lcs_length += width - unmatched.bit_count()
    return len(first) + len(second) - 2 * lcs_length <= max_edits


def find_nearest_candidates(
    queries: Sequence[TextSketch],
    candidates: Sequence[TextSketch],
    rule: OrderMinHash,
    count: int,
) -> Iterator[tuple[int, int, int]]:
    """Return up to ``count`` (node, candidate, edit distance lower bound) tuples per query node.

    A candidate must belong to a different component and pass the length and parity filters. Each
    node's candidates are ordered by the lower bound, with ties broken by the smallest node id.
    """
    pairs = [np.empty((3, 0), np.int64)]
    pairs += (
        _screen_candidates(*batches, rule)
        for batches in product(_batch_by_width(queries), _batch_by_width(candidates))
    )
    nodes, candidate_nodes, min_edits = pairs = np.concatenate(pairs, axis=1)
    order = np.lexsort((candidate_nodes, min_edits, nodes))
    in_top_k = (
        np.arange(len(order)) - np.searchsorted(nodes[order], nodes[order]) < count
    )
    return zip(*pairs[:, order[in_top_k]].tolist())


def _batch_by_width(sketches: Sequence[TextSketch]) -> Iterator[TextSketch]:
    """Yield one columnar ``TextSketch`` batch per parity width, sorted by ascending size."""
    by_size = sorted(sketches, key=attrgetter("size"))
    for width, group in groupby(by_size, lambda sketch: len(sketch.parities)):
        *int_fields, parities = zip(*group)
        yield TextSketch(
            *np.array(int_fields),
            np.frombuffer(b"".join(parities), "u1").reshape(-1, width),
        )


def _screen_candidates(
    queries: TextSketch, candidates: TextSketch, rule: OrderMinHash
) -> np.ndarray:
    """Return the query nodes, candidate nodes and edit lower bounds of pairs that pass the filters.

    A single matrix product compares the parity bits of all pairs across the two batches.
    """
    min_sizes, max_sizes = zip(queries.size[[0, -1]], candidates.size[[0, -1]])
    if max(min_sizes) * rule.similarity > min(max_sizes) + 1e-6:
        return np.empty((3, 0), np.int64)
    width = min(queries.parities.shape[1], candidates.parities.shape[1])
    query_signs = _parities_to_signs(queries.parities, width)
    candidate_signs = _parities_to_signs(candidates.parities, width)
    agreement = query_signs @ candidate_signs.T
    min_agreement = 8 * width - 2 * rule.max_edits(queries.size + candidates.size[-1])
    rows, columns = np.nonzero(
        agreement >= min_agreement.astype(query_signs.dtype)[:, None]
    )
    min_edits = (8 * width - agreement[rows, columns].astype(np.int64)) // 2
    min_edits = np.maximum(
        min_edits, np.abs(queries.size[rows] - candidates.size[columns])
    )
    is_eligible = min_edits <= rule.max_edits(
        queries.size[rows] + candidates.size[columns]
    )
    is_eligible &= queries.component[rows] != candidates.component[columns]
    return np.array([queries.node[rows], candidates.node[columns], min_edits])[
        :, is_eligible
    ]


def _parities_to_signs(parities: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold parities to ``width`` bytes and map bits to +1/-1 in a dtype that sums exactly."""
    folded = np.bitwise_xor.reduce(parities.reshape(len(parities), -1, width), axis=1)
    signs = 1 - 2 * np.unpackbits(folded, axis=1).view(np.int8)
    return signs.astype(np.float32 if 8 * width <= 1 << 24 else np.float64)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(31)) * _SCRAMBLE
    return hashes ^ hashes >> np.uint64(29)


def _hash_with_occurrence(shingles: np.ndarray) -> np.ndarray:
    """Return ``shingles`` with each duplicate rehashed together with its occurrence index."""
    ordered = np.sort(shingles)
    if (ordered[1:] != ordered[:-1]).all():
        return shingles
    occurrence = (np.arange(len(ordered)) - np.searchsorted(ordered, ordered)).astype(
        np.uint64
    )
    result = np.empty_like(shingles)
    rehashed = np.where(occurrence, _mix_hashes(ordered + occurrence * _STEP), ordered)
    result[np.argsort(shingles, kind="stable")] = rehashed
    return result
