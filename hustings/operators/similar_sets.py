"""Set similarity self-join using Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.parsing import evaluated_once
from hustings.operators.candidates import TILE_SIZE, tiled_join, rank_by_rarity
from hustings.operators.relational import (
    repartition_for_compute,
    first_per_key,
    skew_safe_join,
)
from hustings.sources.scratch import Scratch

_PARITY_WORDS = 4


def similar_sets(
    sets: DataFrame, threshold: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs ``id_a < id_b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``sets`` has an ``id`` and ``elements``, a non-empty array of distinct 64-bit hashes. Identical
    sets are deduplicated before the search, and the result is expanded back to all their IDs.
    """
    scratch = Scratch(sets.sparkSession, "sets")
    digest = F.expr("unhex(sha2(array_join(sort_array(elements), ','), 256))")
    sets = scratch.keep(repartition_for_compute(sets).withColumn("digest", digest))
    distinct_sets = scratch.keep(first_per_key(sets, ["digest"], ["id"]))
    groups = distinct_sets.selectExpr("digest", "id AS group")
    members = scratch.keep(skew_safe_join(sets, groups, "digest").select("id", "group"))

    candidates = _generate_candidate_pairs(distinct_sets, threshold, tile_size, scratch)
    for side in "ab":
        elements = distinct_sets.selectExpr(
            f"id AS group_{side}", f"elements AS {side}"
        )
        candidates = skew_safe_join(candidates, elements, f"group_{side}")
    matches = (
        candidates.withColumn(
            "common", evaluated_once(F.size(F.array_intersect("a", "b")))
        )
        .selectExpr(
            "group_a", "group_b", "common / (size(a) + size(b) - common) AS similarity"
        )
        .filter(F.col("similarity") >= threshold)
    )
    for side in "ab":
        matches = skew_safe_join(
            matches, members.toDF(side, f"group_{side}"), f"group_{side}"
        )
    identical_pairs = tiled_join(members, members, "group", tile_size).filter(
        "a.id < b.id"
    )
    ordered = matches.selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b", "similarity"
    )
    return ordered.union(identical_pairs.selectExpr("a.id", "b.id", "1D"))


def _generate_candidate_pairs(
    sets: DataFrame, threshold: float, tile_size: int, scratch: Scratch
) -> DataFrame:
    """Return the pairs that pass a rarest-first prefix filter and two upper bounds on overlap.

    Positional bound: the overlap is at most ``sharable`` at the pair's rarest shared element.
    Parity bound: each element of the symmetric difference flips at most one parity bit.
    """
    parities = {
        f"parity_{word}": F.expr(
            f"aggregate(filter(elements, e -> pmod(e >> 6, {_PARITY_WORDS}) = {word}), 0L, "
            "(bits, e) -> bits ^ shiftleft(1L, int(e & 63)))"
        )
        for word in range(_PARITY_WORDS)
    }
    signatures = sets.withColumns({"total": F.size("elements"), **parities})
    prefixes = scratch.keep(
        rank_by_rarity(sets.selectExpr("id", "explode(elements) AS element"))
        .join(signatures.drop("elements", "digest"), "id")
        .withColumn("sharable", F.expr("total - rank + 1"))
        .filter(F.expr("sharable / total") >= threshold)
    )
    smaller_set_prefixes = prefixes.filter(
        F.expr("sharable / (2 * total - sharable)") >= threshold
    )
    hamming_distance = " + ".join(
        f"bit_count(a.{name} ^ b.{name})" for name in parities
    )
    max_overlap = F.expr(
        f"least(a.sharable, b.sharable, (a.total + b.total - ({hamming_distance})) div 2)"
    )
    return (
        tiled_join(smaller_set_prefixes, prefixes, "element", tile_size)
        .filter("a.total < b.total OR a.total = b.total AND a.id < b.id")
        .filter(max_overlap / (F.expr("a.total + b.total") - max_overlap) >= threshold)
        .selectExpr("a.id AS group_a", "b.id AS group_b")
        .distinct()
    )
