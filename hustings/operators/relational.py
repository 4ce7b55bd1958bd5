"""Generic join, deduplication and ordering helpers that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.sources.scratch import materialize


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Equi-join ``df``, whose ``keys`` may be heavily skewed, to a possibly large lookup table.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits
    skewed partitions of ``df``. It can only split when both sides come directly from a shuffle,
    and a lookup that was just aggregated by the same keys would skip its shuffle. Null-safe
    equality gives the join its own partitioning. Null keys still match nothing, as they are
    filtered out of the lookup. Two consecutive joins on the same keys would share a partitioning,
    so join their lookup tables to each other first.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    non_null_lookup = lookup.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(non_null_lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order``, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, F.max_by, order)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, F.min_by, order)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[..., Column],
    order: Sequence[Column | str],
) -> DataFrame:
    columns = df.columns
    value_struct = F.struct(*(name for name in columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(value_struct, F.struct(*order)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in columns)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order``, numbered from 1 in ``rank_column``.

    Spark pushes the row number filter below the shuffle, so each task shuffles at most ``n`` rows
    per group regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def with_lag_columns(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    block: Column,
    values: Sequence[str],
    seeds: DataFrame | None = None,
) -> DataFrame:
    """For each column in ``values``, add ``previous_<name>`` from the key's preceding row.

    Equivalent to ``lag``, without sending all of a key's rows to one task. ``block`` must split
    ``order`` into contiguous ranges. The lag is computed within each block first, and then across
    blocks using only the first and last row of each. ``seeds`` optionally supplies the values
    that precede each key's first row.
    """
    window = f"OVER (PARTITION BY {key}, _block ORDER BY {', '.join(order)})"
    within_blocks = df.withColumn("_block", block).selectExpr(
        "*",
        f"row_number() {window} = 1 AS _opens",
        f"lead(true) {window} IS NULL AS _closes",
        *(f"lag({name}) {window} AS previous_{name}" for name in values),
    )
    if seeds is not None:
        within_blocks = union_by_name(within_blocks, seeds.select(key, *values))
    cross_block_lags = {
        f"previous_{name}": F.expr(f"IF(_opens, lag({name}) {window}, previous_{name})")
        for name in values
    }
    return (
        within_blocks.withColumn(
            "_block", F.expr("IF(_opens OR _closes, NULL, _block)")
        )
        .withColumns(cross_block_lags)
        .filter("_opens IS NOT NULL")
        .drop("_block", "_opens", "_closes")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions ahead of a compute-intensive step.

    AQE coalesces partitions by input size and would otherwise run such a step in too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number all rows from 1 by ``order`` without a single-partition sort.

    The rows are range-partitioned, sorted and materialized, which keeps the partitions stable
    across task retries. Only per-partition statistics are collected, to compute each offset.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        ),
        "sorted",
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, rows_before = [], 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets.append(f"{partition_id}, {rows_before + 1 - first_id}L")
        rows_before += row_count
    row_number_expr = (
        f"_serial + CAST(map({', '.join(offsets)}) AS MAP<INT, BIGINT>)[_range]"
    )
    return sorted_df.select(F.expr(row_number_expr).alias(name), *df.columns)
