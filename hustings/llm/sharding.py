"""Assign documents to shards stratified by source, using only Spark SQL.

Each source's documents are ordered by a seeded hash and given evenly spaced fractional ranks from 0
to 1. Sorting all documents by fractional rank interleaves the sources proportionally, so any
contiguous range has the overall source distribution. The result is split into equal-sized shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.placement import broadcast_if_small, unit_hash
from hustings.operators.relational import (
    with_global_row_number,
    get_shuffle_partitions,
    union_by_name,
)
from hustings.sources.scratch import Scratch, materialize

RANGES_PER_TASK = 16


def plan_shards(
    documents: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``shard``, zero-based ``slot`` and seeded random ``draw``.

    Shard sizes differ by at most one row, and the plan depends only on the ids, strata and seed.
    Only the id and stratum columns are read, and the stratum is returned as a hash, ``stratum_key``.
    Null strata and ids are treated as ordinary values. Rows with the same id and stratum each get a
    slot and a distinct ``copy`` number, which is null for all other rows. Empty input returns no rows.
    """
    keys_df = documents.select("doc_id", documents[stratum_col].alias("stratum"))
    return _build_shard_plan(
        _with_random_draw(keys_df, "stratum", seed), num_shards, seed
    )


def write_shards(
    documents: DataFrame,
    output_dir: str,
    num_shards: int,
    stratum_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Write the documents as planned by ``plan_shards`` to a new ``output_dir`` and read them back.

    Shard N is the Parquet partition ``shard=N``. Reading its files in name order gives its rows in
    ``slot`` order. Existing ``shard`` and ``slot`` columns are replaced. All rows are kept, including
    those with null, empty or very long text, and duplicates each get their own slot. Empty input
    produces a directory with no shards.

    Rows are partitioned directly by output file and matched to the plan within that partition, so
    they are shuffled only once, unless there are too many strata to broadcast the file ranges.
    """
    spark = documents.sparkSession
    randomized_df = _with_random_draw(documents, stratum_col, seed)
    plan_df = _build_shard_plan(randomized_df, num_shards, seed)
    files_per_shard = math.ceil(get_shuffle_partitions(spark) / num_shards)
    num_files = num_shards * files_per_shard
    shard_size = max(math.ceil(plan_df.count() / num_shards), 1)
    file_expr = (
        f"int(shard * {files_per_shard} + slot * {files_per_shard} DIV {shard_size})"
    )
    plan_df = plan_df.withColumn("file", F.expr(file_expr))
    keyed_df = randomized_df.withColumn("stratum_key", F.xxhash64("stratum.name")).drop(
        "stratum"
    )
    routed_df = (
        keyed_df.withColumn("cell", F.floor(F.col("draw") * num_files))
        .join(_build_file_ranges(plan_df, num_files), ["stratum_key", "cell"])
        .filter("draw BETWEEN lowest AND highest")
        .drop("cell", "lowest", "highest")
    )
    document_window = Window.partitionBy(
        "file", "draw", "stratum_key", "doc_id", "copy"
    )
    sharded_df = (
        union_by_name(routed_df, plan_df)
        .repartitionById(num_files, F.col("file"))
        .withColumns(
            {name: F.max(name).over(document_window) for name in ("slot", "shard")}
        )
        .filter("row IS NOT NULL AND slot IS NOT NULL")
        .select("row.*", "slot", "shard")
        .sortWithinPartitions("shard", "slot")
    )
    sharded_df.write.parquet(output_dir, partitionBy="shard", compression="zstd")
    return spark.read.schema(sharded_df.schema).parquet(output_dir)


def _build_file_ranges(plan_df: DataFrame, num_buckets: int) -> DataFrame:
    """Return the ``draw`` range per stratum and file, once per bucket (``cell``) it overlaps."""
    ranges_df = plan_df.groupBy("stratum_key", "file").agg(
        F.min("draw").alias("lowest"), F.max("draw").alias("highest")
    )
    bucket_expr = f"explode(sequence(floor(lowest * {num_buckets}), floor(highest * {num_buckets}))) AS cell"
    return broadcast_if_small(
        materialize(ranges_df.selectExpr("*", bucket_expr), "routes")
    )


def _with_random_draw(documents: DataFrame, stratum_col: str, seed: int) -> DataFrame:
    """Return each ``row``, its key (``doc_id``, ``stratum``, ``copy``) and a seeded hash, ``draw``."""
    keyed_df = documents.select(
        F.struct("*").dropFields("shard", "slot").alias("row"),
        "doc_id",
        F.struct(documents[stratum_col].alias("name")).alias("stratum"),
    )
    draw = unit_hash(F.lit(seed), "doc_id", "stratum.name", "copy")
    return _with_duplicate_index(keyed_df).withColumn("draw", draw)


def _with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add a ``copy`` number to rows with a duplicate id and stratum, ordered by content hash.

    Only duplicates are shuffled. A materialized serial number spreads identical rows across tasks.
    """
    df = df.withColumn("name", F.xxhash64("doc_id", "stratum"))
    duplicate_keys_df = materialize(
        df.groupBy("name").count().filter("count > 1").select("name"), "repeats"
    )
    if duplicate_keys_df.isEmpty():
        return df.withColumn("copy", F.lit(None).cast("long")).drop("name")
    duplicate_keys_df = broadcast_if_small(duplicate_keys_df)
    duplicates_df = df.join(duplicate_keys_df, "name", "left_semi").withColumns(
        {
            "content": F.xxhash64(F.to_json("row")),
            "serial": F.monotonically_increasing_id(),
        }
    )
    order_cols = ["name", "content", "serial"]
    with Scratch(df.sparkSession, "copies") as scratch:
        numbered_df = with_global_row_number(
            scratch.keep(duplicates_df), order_cols, "copy"
        )
    return union_by_name(
        df.join(duplicate_keys_df, "name", "left_anti"), numbered_df
    ).drop(*order_cols)


def _build_shard_plan(df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    tiebreakers = ["doc_id", "copy"]
    with Scratch(df.sparkSession, "interleaving") as scratch:
        ranked_df = _rank_within_groups(
            scratch.keep(df.drop("row")), ["stratum"], "draw", tiebreakers
        )
        # A random offset per stratum keeps small strata from clustering at the midpoint.
        fractional_rank = (F.col("rank") + unit_hash(F.lit(seed), "stratum")) / F.col(
            "total"
        )
        fractions_df = ranked_df.select(
            *tiebreakers, "stratum", "draw", fractional_rank.alias("fraction")
        )
        interleaved_df = _rank_within_groups(
            scratch.keep(fractions_df), [], "fraction", ["stratum", *tiebreakers]
        )
        plan_df = interleaved_df.selectExpr(
            *tiebreakers,
            "xxhash64(stratum.name) AS stratum_key",
            "draw",
            f"CAST(rank * {num_shards} DIV total AS INT) AS shard",
            f"rank - (shard * total + {num_shards - 1}) DIV {num_shards} AS slot",
        )
        return materialize(plan_df, "shard-plan")


def _rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], sort_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group and the group's row count, ``total``.

    ``sort_col`` is uniform from 0 to 1, so equal-width buckets are roughly balanced. Rows are
    numbered within their bucket, and only bucket counts are summed per group. No task has to hold
    an entire group, and the ranks do not depend on the number of buckets.
    """
    num_buckets = RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    df = df.withColumn("stretch", F.floor(F.col(sort_col) * num_buckets))
    bucket_cols = [*group_cols, "stretch"]
    group_window = Window.partitionBy(*group_cols)
    offset = F.sum("count").over(group_window.orderBy("stretch")) - F.col("count")
    total = F.sum("count").over(group_window)
    offsets_df = (
        df.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, offset.alias("before"), total.alias("total"))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy(*bucket_cols).orderBy(sort_col, *tiebreakers)
        )
        - 1
    )
    return df.join(offsets_df, bucket_cols).withColumn(
        "rank", F.col("before") + local_rank
    )
