"""A bit-sliced index over one block of integer vectors.

Slice ``j`` of an attribute is a bitmap holding bit ``j`` of that attribute for every row. Adding
two attributes is then a ripple-carry addition of bitmaps that processes 64 rows per machine word
(Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001). In the arrays below, the first
axis indexes slices, least significant first, and the last axis indexes the words of a bitmap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_GROUP_SIZE = 8
# Queries are batched up to this many bitmap words so that each batch fits in the CPU cache.
_WORDS_PER_CHUNK = 1024
_BIGINT = np.iinfo(np.int64)


class BitSlicedIndex:
    """Index over integer vectors, passed as floats so that values can exceed 64 bits."""

    def __init__(self, rows: np.ndarray) -> None:
        self._rows = rows
        self._present = _pack_bitmaps(np.ones(len(rows), bool))
        bits = _twos_complement(
            np.pad(rows, ((0, 0), (0, -rows.shape[1] % _GROUP_SIZE))).T
        )
        # Flipping the sign bit makes values non-negative and shifts a query's scores by a constant.
        bits[-1] ^= True
        slices = _pack_bitmaps(bits).reshape(
            len(bits), -1, _GROUP_SIZE, len(self._present)
        )
        self._sum_slices = len(bits) + (rows.shape[1] - 1).bit_length()
        # Precompute the subset sums of each group of eight adjacent attributes for all queries.
        shape = (len(bits) + 3, slices.shape[1], 1 << _GROUP_SIZE, len(self._present))
        self._subset_sums = np.zeros(shape, np.uint64)
        for member in range(_GROUP_SIZE):
            sums_with_member = self._subset_sums[:, :, 1 << member : 2 << member]
            sums_with_member[:] = self._subset_sums[:, :, : 1 << member]
            _add_in_place(sums_with_member, slices[:, :, member, None])

    def search(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and inner products for each query's top ``k`` rows.

        Ties go to the lower row index, and a query's results are unordered. Inner products are
        clipped to the int64 range.
        """
        batch_size = max(_WORDS_PER_CHUNK // len(self._present), 1)
        top_rows = [
            rows
            for start in range(0, len(queries), batch_size)
            for rows in self._select(
                self._scores(queries[start : start + batch_size]), k
            )
        ]
        query_idx = np.repeat(np.arange(len(queries)), [len(rows) for rows in top_rows])
        row_idx = np.concatenate(top_rows)
        return (
            query_idx,
            row_idx,
            _inner_products(queries[query_idx], self._rows[row_idx]),
        )

    def _scores(self, queries: np.ndarray) -> np.ndarray:
        """Compute every row's bit-sliced score for each query, up to a per-query constant."""
        subsets = np.packbits(_twos_complement(queries), axis=-1, bitorder="little")
        sums = np.zeros(
            (self._sum_slices, *subsets.shape[:2], len(self._present)), np.uint64
        )
        for group in range(subsets.shape[2]):
            _add_in_place(sums, self._subset_sums[:, group, subsets[:, :, group]])
        # The query's sign bit has negative weight; the complement negates its sum up to a constant.
        sums[:, -1] = ~sums[:, -1]
        scores = np.zeros((len(sums) + len(subsets), *sums.shape[2:]), np.uint64)
        for shift in range(len(subsets)):
            _add_in_place(scores[shift:], sums[:, shift])
        return scores

    def _select(self, scores: np.ndarray, k: int) -> Iterator[np.ndarray]:
        """Yield each query's top ``k`` row indices, scanning from the most significant slice."""
        selected = np.zeros_like(scores[0])
        candidates = selected | self._present
        for bitmap in scores[::-1]:
            higher = selected | candidates & bitmap
            exceeds_k = np.bitwise_count(higher).sum(axis=1, keepdims=True) > k
            candidates &= np.where(exceeds_k, bitmap, ~bitmap)
            selected = np.where(exceeds_k, selected, higher)
        for confirmed, tied in zip(selected, candidates):
            yield np.concatenate([_set_bit_indices(confirmed), _set_bit_indices(tied)])[
                :k
            ]


def _twos_complement(values: np.ndarray) -> np.ndarray:
    """Return the two's complement bits of integers along a new first axis, sign bit last."""
    bits = []
    for _ in range(int(np.abs(values).max()).bit_length() + 1):
        halves = np.floor(values * 0.5)
        bits.append(values != halves * 2)
        values = halves
    return np.array(bits)


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.zeros(
        (*flags.shape[:-1], flags.shape[-1] + -flags.shape[-1] % 64), bool
    )
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def _set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def _add_in_place(total: np.ndarray, addend: np.ndarray) -> None:
    """Add ``addend`` to ``total`` in place; ``total`` must have enough slices for the sum."""
    carry = np.zeros_like(total[0])
    for bitmap, other in zip(total, addend):
        partial_sum = bitmap ^ other
        partial_carry = bitmap & other
        np.bitwise_xor(partial_sum, carry, out=bitmap)
        carry &= partial_sum
        carry |= partial_carry
    for bitmap in total[len(addend) :]:
        bitmap ^= carry
        carry &= ~bitmap


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact row-wise inner products, using Python ints if floats could lose precision."""
    if int(np.abs(left).max()) * int(np.abs(right).max()) * left.shape[1] < 1 << 53:
        return np.einsum("ij,ij->i", left, right).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    return (
        (to_int(left) * to_int(right))
        .sum(axis=1)
        .clip(_BIGINT.min, _BIGINT.max)
        .astype(np.int64)
    )
