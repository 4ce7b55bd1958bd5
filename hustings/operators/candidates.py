"""Candidate generation for set similarity joins, with no cross join and no false negatives.

Prefix filtering sorts each set's elements by ascending frequency, so two similar sets must share
an element in their prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Shared boilerplate sorts last, so it generates no candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.operators.relational import repartition_for_compute, skew_safe_join

TILE_SIZE = 512


def rank_by_rarity(elements: DataFrame) -> DataFrame:
    """Add the ``rank`` of each ``element`` within its ``id``, starting at 1 for the rarest."""
    frequency = elements.groupBy("element").agg(F.count("*").alias("frequency"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("frequency", "element"))
    return (
        skew_safe_join(elements, frequency, "element")
        .withColumn("rank", rank)
        .drop("frequency")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Inner join ``left`` and ``right`` on ``key``, returning rows as structs ``a`` and ``b``.

    To handle skew, rows with a hot key are hashed by ``id`` into a grid of tiles that can run
    in separate tasks.
    """

    def count_tiles(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.expr(f"ceil(count(*) / {tile_size}) AS {side}_tiles")
        )

    grid = count_tiles(left, "a").join(count_tiles(right, "b"), key)
    join_keys = [key, "a_tile", "b_tile"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tiled = skew_safe_join(
            df.selectExpr(key, f"struct(*) AS {side}"), grid, key, how="inner"
        )
        replicated = tiled.selectExpr(
            key,
            side,
            f"pmod(xxhash64({side}.id), {side}_tiles) AS {side}_tile",
            f"explode(sequence(0L, {other_side}_tiles - 1)) AS {other_side}_tile",
        )
        return repartition_for_compute(replicated, *join_keys)

    pairs = assign_tiles(left, "a", "b").join(
        assign_tiles(right, "b", "a").hint("merge"), join_keys
    )
    return pairs.select("a", "b")
