"""Spark session creation and configuration for the pipeline's jobs."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Adaptive query execution picks broadcast joins by runtime size and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming and iterative jobs rerun the same plans, so let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Tables have few partitions, so use concurrent writers to avoid a sort in each task.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # Arrow batches are copied several times off-heap, so cap their size for long text columns.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Recording a Python call site for every expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Spark estimates a join side's size from its compressed files, but the broadcast hash table can be
# 50 times larger, and several are held in memory while a transaction's writes run concurrently.
BROADCAST_THRESHOLD_BYTES = 2 * 1024**2

_BROADCAST_THRESHOLD_KEYS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)


def local_settings(cores: int) -> dict[str, str]:
    """Return local-mode Spark settings sized for tables of up to a few gigabytes."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.buffer.pageSize": "2m",
    }


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and sizing come from ``settings`` or spark-submit."""
    options = {"spark.app.name": "hustings", **SETTINGS, **(settings or {})}
    return SparkSession.builder.config(map=options).getOrCreate()


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the broadcast join thresholds at :data:`BROADCAST_THRESHOLD_BYTES`.

    Lower thresholds are left unchanged. Overridden settings are restored on exit.
    """
    original_thresholds = {
        key: spark.conf.get(key, None)
        for key in _BROADCAST_THRESHOLD_KEYS
        if _parse_size_bytes(spark.conf.get(key) or "0") > BROADCAST_THRESHOLD_BYTES
    }
    for key in original_thresholds:
        spark.conf.set(key, BROADCAST_THRESHOLD_BYTES)
    try:
        yield
    finally:
        for key, value in original_thresholds.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_size_bytes(size: str) -> int:
    """Parse a Spark size string, such as ``256k``, ``10MB`` or ``-1``, into bytes."""
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
