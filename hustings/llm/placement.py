"""Join and partitioning helpers that minimise shuffling of wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
SAMPLES_PER_RANGE = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``BROADCAST_ROWS`` rows.

    Expects a materialized table with a few numeric columns. A larger table is returned unchanged
    and falls back to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def unit_hash(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def fingerprint(text: Column | str = "text") -> Column:
    """Return a content hash that distinguishes documents with a duplicate or null ``doc_id``."""
    return F.xxhash64(text).alias("fingerprint")


def same_document(doc_id: Column, text: Column, df: DataFrame) -> Column:
    """Build the condition for joining to ``df`` on ``doc_id`` (null-safe) and ``fingerprint``."""
    return doc_id.eqNullSafe(df["doc_id"]) & (F.xxhash64(text) == df["fingerprint"])


def range_bounds(keys: DataFrame, range_weight: float) -> list[str]:
    """Return sorted ``key`` bounds for ranges whose ``weight`` sums to about ``range_weight``.

    Rows are sampled by a hash of their key, in proportion to their weight. Unlike with Spark's
    range partitioning, the bounds therefore depend only on the data. About ``SAMPLES_PER_RANGE``
    keys per range are collected to the driver.
    """
    is_sampled = unit_hash("key") * range_weight < F.col("weight") * SAMPLES_PER_RANGE
    sample = sorted(
        row.key for row in keys.filter(is_sampled).select("key").distinct().collect()
    )
    return sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def range_index(key: Column, bounds: Sequence[str]) -> Column:
    """Count the sorted ``bounds`` that are at most ``key``, using binary search."""
    if not bounds:
        return F.lit(0)
    bounds_col = F.lit(list(bounds))
    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda i, step: F.when(
            F.get(bounds_col, i + step - 1) <= key, i + step
        ).otherwise(i),
    )
