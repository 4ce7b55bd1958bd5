"""Fuzzy name matching within an edit distance of two, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.candidates import TILE_SIZE, tiled_join, rank_by_rarity
from hustings.sources.scratch import Scratch

MAX_EDIT_DISTANCE = 2
NGRAM_SIZE = 4


def similar_names(
    names: DataFrame, known: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Pair each ``name`` with every known ``match`` at a Levenshtein ``distance`` of at most two.

    Both inputs must have distinct values in their ``name`` column.
    """
    scored_pairs = candidate_name_pairs(names, known, tile_size).withColumn(
        "distance", F.levenshtein("name", "match", MAX_EDIT_DISTANCE)
    )
    return scored_pairs.filter("distance >= 0").distinct()


def candidate_name_pairs(
    names: DataFrame, known: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Generate candidate (``name``, known ``match``) pairs, one row per shared prefix n-gram.

    Uses prefix filtering: an edit changes at most ``NGRAM_SIZE`` n-grams, so similar names share
    one of their ``NGRAM_SIZE * MAX_EDIT_DISTANCE + 1`` rarest n-grams. Every name also has a
    padding-only n-gram, which lets very short names match.
    """
    scratch = Scratch(names.sparkSession, "names")
    all_names = names.selectExpr("name", "false AS known").union(
        known.selectExpr("name", "true")
    )
    all_names = scratch.keep(
        all_names.withColumn("id", F.monotonically_increasing_id())
    )
    padded_expr = (
        f"split(repeat('^', {NGRAM_SIZE}) || name || repeat('$', {NGRAM_SIZE - 1}), '')"
    )
    ngrams_expr = f"transform(sequence(1, size(padded) - {NGRAM_SIZE - 1}), at -> slice(padded, at, {NGRAM_SIZE}))"
    ngrams = all_names.selectExpr("id", f"{padded_expr} AS padded").selectExpr(
        "id",
        f"explode(array_distinct(transform({ngrams_expr}, run -> xxhash64(run)))) AS element",
    )
    prefixes = rank_by_rarity(ngrams).filter(
        F.col("rank") <= NGRAM_SIZE * MAX_EDIT_DISTANCE + 1
    )
    prefixes = scratch.keep(prefixes.join(all_names, "id"))
    pairs = tiled_join(
        prefixes.filter("NOT known"), prefixes.filter("known"), "element", tile_size
    )
    return pairs.selectExpr("a.name AS name", "b.name AS match")
