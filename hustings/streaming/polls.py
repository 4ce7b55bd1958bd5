"""Streaming ingestion of completed polls with incremental report updates."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.config import ReportRules
from hustings.jobs.ingest import ingest_batch
from hustings.jobs.upkeep import follow_store
from hustings.operators.responses import collect_poll_ids
from hustings.schemas import POLL_BATCHES, POLL_LOG, Table
from hustings.sources.landed_files import index_new_files, filter_pages_by_files
from hustings.sources.parquet_folders import read_folders
from hustings.sources.scratch import Scratch
from hustings.sources.tables import TableFolder
from hustings.sources.warehouse import Warehouse
from hustings.streaming.inbox import drain, read_inbox

# Index mapping each response file to the polls it contains.
LANDED_FILES = Table(
    "landed_files",
    {"file": "string", "size": "bigint", "modified": "timestamp", "batch_id": "bigint"},
    key=("file", "size", "modified", "batch_id"),
)
# Completed polls whose record arrived before any of their responses.
AWAITED_POLLS = replace(POLL_BATCHES, name="awaited_polls")


def stream_polls(
    warehouse: Warehouse, inbox: str, landed: TableFolder, rules: ReportRules
) -> None:
    """Ingest the completed polls whose records have landed, and refresh the reports.

    The stream reads poll records rather than responses: an ad's absence is meaningful only once
    all of a poll's responses are in ``landed``, which the poll's end time signals. Polls that
    complete out of order are applied in poll order.

    Late-arriving responses are still ingested by the next call, regardless of the poll's age and
    even if no new poll record arrives. Only new files and files containing an incoming poll are
    read, and reports are recomputed only for the affected ads.
    """

    def process_batch(polls: DataFrame) -> None:
        _ingest_polls(warehouse, landed, polls)
        follow_store(warehouse, rules, datetime.now(UTC))

    drain(
        read_inbox(warehouse.spark, inbox, POLL_BATCHES),
        warehouse,
        "polls",
        process_batch,
    )
    process_batch(read_folders(warehouse.spark, POLL_BATCHES.ddl, []))


def _ingest_polls(
    warehouse: Warehouse, landed: TableFolder, incoming_polls: DataFrame
) -> None:
    """Ingest ``incoming_polls``, plus any responses in new files for previously received polls.

    The file index is updated last. After a failure the files are picked up again, which is safe
    because ingestion is idempotent.
    """
    file_index = warehouse.read(LANDED_FILES)
    incoming_ids = collect_poll_ids(incoming_polls, "id")
    with Scratch(warehouse.spark, "delivery") as scratch:
        new_files = index_new_files(landed, file_index, scratch)
        if not incoming_ids and new_files.isEmpty():
            return
        pending_polls = warehouse.read(AWAITED_POLLS).filter(
            ~F.col("id").isin(incoming_ids)
        )
        polls = _filter_unlogged_polls(warehouse, pending_polls).unionByName(
            incoming_polls
        )
        known_ids = collect_poll_ids(
            polls.select("id").union(warehouse.read(POLL_LOG).select("id")), "id"
        )
        is_known = F.col("batch_id").isin(known_ids)
        files = file_index.filter(F.col("batch_id").isin(incoming_ids)).unionByName(
            new_files
        )
        pages = filter_pages_by_files(landed, files.filter(is_known)).filter(is_known)
        ingest_batch(warehouse, pages, polls, finished_only=True)
        still_pending = _filter_unlogged_polls(
            warehouse, polls.filter("end_time IS NOT NULL")
        )
        with warehouse.transaction() as txn:
            txn.overwrite(
                LANDED_FILES,
                file_index.join(new_files, "file", "anti").unionByName(new_files),
            )
            txn.overwrite(AWAITED_POLLS, still_pending.coalesce(1))


def _filter_unlogged_polls(warehouse: Warehouse, polls: DataFrame) -> DataFrame:
    return polls.join(warehouse.read(POLL_LOG), "id", "left_anti")
