"""Bin-pack document pieces into as few training sequences as possible.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing. A
lower bound on the number of sequences then shows whether the packing is provably optimal.
Pieces in the unfilled sequences of partitions that exceed their bound are reshuffled and repacked.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.pinned import MaterializedRows
from hustings.operators.relational import repartition_for_compute, union_by_name
from hustings.sources.scratch import Scratch, materialize

PIECES_PER_PARTITION = 50_000
ROUNDING_FUNCTIONS = 20

# ``draw`` is a per-piece tie-breaker. ``lot`` is the partition key shared by a sequence's pieces.
_PACKED_SCHEMA = "key long, draw long, lot long, length long, sequence_id long, offset long, certified boolean"


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_partition: int = PIECES_PER_PARTITION
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    A piece has a ``doc_id``, a ``piece`` number and a ``length`` from 1 to ``capacity``. A hash of
    these three columns breaks ties, so the layout does not depend on input partitioning. Other
    columns are never shuffled and pass through unchanged, unless an output column replaces them.
    Duplicate rows and rows with null ids are all packed, and empty input gives empty output.

    ``certified`` is true if the piece's sequence is full or its partition's packing is provably
    optimal. Repacking continues until every piece is certified, one partition is left, or a round
    saves no sequences. It never increases the number of sequences.
    """
    rows = pieces.drop("sequence_id", "offset", "certified").select(
        F.struct("*").alias("row")
    )
    materialized = MaterializedRows(rows, Scratch(pieces.sparkSession, "pieces"))
    # Start with each piece in its own sequence.
    pending = materialized.rows.selectExpr(
        "key",
        "xxhash64(row.doc_id, row.piece, row.length) AS draw",
        "draw AS lot",
        "CAST(row.length AS BIGINT) AS length",
        "key AS sequence_id",
    )
    certified_parts = []
    num_pending = materialized.rows.count()
    prev_num_sequences = math.inf
    with Scratch(pieces.sparkSession, "packing") as scratch:
        for attempt in itertools.count():
            num_partitions = max(math.ceil(num_pending / pieces_per_partition), 1)
            packed = scratch.keep(_repack(pending, num_partitions, attempt, capacity))
            num_sequences, num_open_sequences, num_pending = packed.selectExpr(
                "count_if(offset = 0)",
                "count_if(offset = 0 AND NOT certified)",
                "count_if(NOT certified)",
            ).first()
            if (
                not num_pending
                or num_partitions == 1
                or num_sequences == prev_num_sequences
            ):
                break
            certified_parts.append(packed.filter("certified"))
            pending, prev_num_sequences = (
                packed.filter("NOT certified"),
                num_open_sequences,
            )
        layout = union_by_name(packed, *certified_parts).drop("draw", "lot", "length")
        layout = materialize(layout, "layout")
    return materialized.join(layout, "row").select(
        "row.*", "sequence_id", "offset", "certified"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect the ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id")))
    return packed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each length, in order, to the tightest bin that fits it, and return the bin ids."""
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    new_bin_ids = itertools.count()
    assignments = []
    for length in lengths.tolist():
        index = bisect.bisect_left(free_spaces, length)
        if index == len(free_spaces):
            free_space, bin_id = capacity, next(new_bin_ids)
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        if not bins_by_free_space[free_space - length]:
            bisect.insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
        assignments.append(bin_id)
    return np.array(assignments, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual-feasible function transforms lengths so that any set that fits in one bin still does, so
    the transformed total also bounds the bin count. The functions used here drop lengths below a
    threshold, count lengths that leave less free space than that as a full bin, and round the rest
    to a few steps (Fekete and Schepers, "New classes of fast lower bounds for bin packing
    problems", 2001).
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.append(0, sizes[2 * sizes <= capacity])
    medium_start = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, side="right")
    num_large = len(lengths) - np.append(0, np.cumsum(counts))[large_start]
    functions = [(sizes, capacity)]
    for steps in range(1, ROUNDING_FUNCTIONS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        functions.append(
            (np.where(remainder, quotient * capacity, sizes * steps), capacity * steps)
        )
    bound = 0
    for values, bin_size in functions:
        prefix_sums = np.append(0, np.cumsum(values * counts))
        medium_total = prefix_sums[large_start] - prefix_sums[medium_start]
        bound = max(
            bound, (num_large + (medium_total + bin_size - 1) // bin_size).max()
        )
    return int(bound)


def _repack(
    pending: DataFrame, num_partitions: int, attempt: int, capacity: int
) -> DataFrame:
    """Hash-partition pieces by ``lot``, keeping sequences together, and repack each partition."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("draw", "ascending"),
            ("key", "ascending"),
        ]
        partition = partition.sort_by(sort_keys)
        lengths = partition["length"].to_numpy()
        bins = best_fit(lengths, capacity)
        _, first_indices, previous_bins = np.unique(
            partition["sequence_id"].to_numpy(), return_index=True, return_inverse=True
        )
        if len(first_indices) <= bins.max():
            bins = first_indices[previous_bins]
        return _build_packed_table(partition, bins, attempt, capacity)

    partition_id = F.pmod(F.xxhash64("lot", F.lit(attempt)), F.lit(num_partitions))
    partitioned = repartition_for_compute(
        pending.withColumn("partition", partition_id), "partition"
    )
    return partitioned.groupBy("partition").applyInArrow(pack_partition, _PACKED_SCHEMA)


def _build_packed_table(
    partition: pa.Table, bins: np.ndarray, attempt: int, capacity: int
) -> pa.Table:
    bin_order = np.argsort(bins, kind="stable")
    partition = partition.take(bin_order)
    _, bin_starts, bins = np.unique(
        bins[bin_order], return_index=True, return_inverse=True
    )
    lengths = partition["length"].to_numpy()
    prefix_sums = np.cumsum(lengths) - lengths
    is_full = np.add.reduceat(lengths, bin_starts) == capacity
    return pa.table(
        {
            "key": partition["key"],
            "draw": partition["draw"],
            "lot": partition["draw"].to_numpy()[bin_starts][bins],
            "length": lengths,
            "sequence_id": attempt << 52
            | partition["partition"][0].as_py() << 26
            | bins,
            "offset": prefix_sums - prefix_sums[bin_starts][bins],
            "certified": is_full[bins]
            | (len(bin_starts) == lower_bound(lengths, capacity)),
        }
    )
