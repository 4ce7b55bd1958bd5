"""Streaming from an inbox: a landing directory into which complete Parquet folders are moved."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.responses import collect_poll_ids
from hustings.schemas import Table
from hustings.sources.files import Files
from hustings.sources.scratch import Scratch
from hustings.sources.warehouse import Warehouse

REPLAY_DELIVERIES = 3

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_inbox(spark: SparkSession, inbox: str, table: Table) -> DataFrame:
    """Read an inbox as a streaming DataFrame with the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    return reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE).parquet(
        inbox
    )


def drain(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], object],
) -> None:
    """Run ``process_batch`` on all available data, checkpointing under ``name``.

    After a restart, Spark replays the unfinished micro-batch, so ``process_batch`` must be
    idempotent and commit its tables in a single transaction.
    """
    query = (
        stream.writeStream.option(
            "checkpointLocation", f"{warehouse.root}/_streams/{name}"
        )
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay(
    df: DataFrame, poll_col: str, max_deliveries: int = REPLAY_DELIVERIES
) -> Iterator[str]:
    """Replay a table into a temporary inbox for backfill, yielding its path after each delivery.

    Each delivery is one folder covering an ascending range of ``poll_col``, so polls arrive
    complete and in order. An empty table produces one empty delivery. The inbox is deleted when
    iteration ends.
    """
    poll_ids = collect_poll_ids(df, poll_col)
    polls_per_delivery = max(math.ceil(len(poll_ids) / max_deliveries), 1)
    boundaries = poll_ids[polls_per_delivery::polls_per_delivery]
    delivery_index = sum(
        ((F.col(poll_col) >= start).cast("int") for start in boundaries), F.lit(0)
    )
    with Scratch(df.sparkSession, "replay") as scratch:
        staging_dir = f"{scratch.path}/staged"
        inbox = f"{scratch.path}/inbox"
        df.withColumn("delivery", delivery_index).write.parquet(
            staging_dir, partitionBy="delivery"
        )
        fs = Files(df.sparkSession, scratch.path)
        fs.make_folder(inbox)
        for index in range(len(boundaries) + 1):
            if poll_ids:
                fs.rename(f"{staging_dir}/delivery={index}", f"{inbox}/{index}")
            yield inbox
