"""Streaming jobs over landed archive responses: a change feed, new-ad alerts and crawler health."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.changes import (
    VERSION_COLUMNS,
    filter_new_or_changed,
    classify_changes,
    attach_sighting_content,
)
from hustings.operators.funders import resolve_affiliations
from hustings.operators.relational import (
    first_per_key,
    last_per_key,
    skew_safe_join,
    union_by_name,
)
from hustings.operators.responses import (
    collect_poll_ids,
    response_counts,
    summarize_responses,
)
from hustings.operators.versions import number_versions
from hustings.schemas import (
    AD_VERSIONS,
    ARCHIVE_PAGES,
    BY_POLL_RANGE,
    LABELLED_FUNDER,
    Table,
)
from hustings.sources.archive import ARRIVAL_ORDER, read_sightings
from hustings.sources.scratch import Scratch
from hustings.sources.warehouse import Warehouse, append_table
from hustings.streaming.inbox import drain, read_inbox

logger = logging.getLogger(__name__)

CHANGE_FEED = Table(
    "change_feed",
    {
        **{name: AD_VERSIONS.columns[name] for name in VERSION_COLUMNS},
        "version_no": "int",
        "status": "string",
        "changed_fields": "string",
        "batch_id": "bigint",
        "response_id": "bigint",
        "list_pos": "int",
        "captured_at": "timestamp",
    },
    key=("id", "version_no"),
)
# Per-ad state for the change feed: the number, poll and field hashes of the latest version.
FEED_STATE = Table(
    "change_feed_state",
    {
        "id": "bigint",
        "version_no": "int",
        "batch_id": "bigint",
        "hashes": "array<bigint>",
    },
    key=("id",),
    partitions=(BY_POLL_RANGE,),
)
NEW_AD_ALERTS = Table(
    "new_ad_alerts",
    {
        "id": "bigint",
        "batch_id": "bigint",
        "captured_at": "timestamp",
        "search_term": "string",
        "snapshot_url": "string",
        "page_name": "string",
        **LABELLED_FUNDER,
        "new_funder": "boolean",
    },
    key=("id",),
)
CRAWL_HEALTH = Table(
    "crawl_health",
    {
        "window_start": "timestamp",
        "batch_id": "bigint",
        **dict.fromkeys(("responses", "unreadable", "errors", "ad_entries"), "bigint"),
    },
    key=("window_start", "batch_id"),
)
COUNTED_RESPONSES = Table(
    "counted_responses", {"response_id": "bigint"}, key=("response_id",)
)

HEALTH_WINDOW = "15 minutes"

_POLLS_IN_FEED = "polls_in_change_feed"
_VERDICT = ("status", "changed_fields")


def stream_changes(warehouse: Warehouse, inbox: str) -> None:
    """Append sightings that are new or differ from the ad's previous one to :data:`CHANGE_FEED`.

    Polls must arrive complete and in order, as each is processed only once. The feed is never
    read: sightings are compared with the ad's row in :data:`FEED_STATE`, which is committed with
    the feed. Unlike Spark's keyed state, this avoids sending all sightings of a hot key to one task.
    """

    def process_batch(pages: DataFrame) -> None:
        processed_ids = set(warehouse.mark(_POLLS_IN_FEED, []))
        incoming_ids = set(collect_poll_ids(pages, "batch_id"))
        if skipped_ids := sorted(incoming_ids & processed_ids):
            logger.warning(
                "polls %s are in the feed; their further responses are not read",
                skipped_ids,
            )
        state = warehouse.read(FEED_STATE)
        is_unprocessed = F.col("batch_id").isin(incoming_ids - processed_ids)
        with Scratch(
            warehouse.spark, "feed"
        ) as scratch, warehouse.transaction() as txn:
            sightings = scratch.keep(
                read_sightings(pages.filter(is_unprocessed), keep_copies=True)
            )
            versions = _assign_next_versions(state, sightings, scratch)
            txn.append(
                CHANGE_FEED,
                attach_sighting_content(versions, sightings, "version_no", *_VERDICT),
            )
            latest_versions = last_per_key(
                versions.select(*FEED_STATE.columns), ["id"], ["version_no"]
            )
            txn.rewrite(
                FEED_STATE,
                affected=state.join(latest_versions, "id", "left_semi"),
                update=lambda df: last_per_key(
                    df.union(latest_versions), ["id"], ["version_no"]
                ),
            )
            txn.set_mark(_POLLS_IN_FEED, sorted(processed_ids | incoming_ids))

    drain(
        read_inbox(warehouse.spark, inbox, ARCHIVE_PAGES),
        warehouse,
        CHANGE_FEED.name,
        process_batch,
    )


def _assign_next_versions(
    state: DataFrame, sightings: DataFrame, scratch: Scratch
) -> DataFrame:
    """Number new or changed sightings, continuing from ``state``. Content columns are omitted."""
    matched_state = state.join(sightings.select("id").distinct(), "id", "left_semi")
    changes = filter_new_or_changed(classify_changes(sightings, matched_state))
    changes = scratch.keep(
        changes.select("id", *ARRIVAL_ORDER, "captured_at", "hashes", *_VERDICT)
    )
    version_offsets = state.selectExpr("id", "version_no AS earlier")
    versions = skew_safe_join(number_versions(changes), version_offsets, "id")
    version_no = F.expr("coalesce(earlier, 0) + version_no")
    return scratch.keep(versions.withColumn("version_no", version_no))


def stream_new_ad_alerts(
    warehouse: Warehouse, inbox: str, ads: DataFrame, labels: DataFrame
) -> None:
    """Append the first sighting of each ad that is not in ``ads`` to :data:`NEW_AD_ALERTS`."""
    known_funders = ads.selectExpr("funding_entity", "true AS known_funder").distinct()
    funders = known_funders.join(resolve_affiliations(labels), "funding_entity", "full")

    def process_batch(pages: DataFrame) -> None:
        sightings = read_sightings(
            pages, ("page_name", "funding_entity"), keep_copies=True
        )
        known_ids = ads.select("id").union(warehouse.read(NEW_AD_ALERTS).select("id"))
        new_ads = first_per_key(sightings, ["id"], ARRIVAL_ORDER).join(
            known_ids, "id", "left_anti"
        )
        alerts = skew_safe_join(new_ads, funders, "funding_entity").withColumn(
            "new_funder", F.expr("funding_entity IS NOT NULL AND known_funder IS NULL")
        )
        append_table(warehouse, NEW_AD_ALERTS, alerts)

    drain(
        read_inbox(warehouse.spark, inbox, ARCHIVE_PAGES),
        warehouse,
        NEW_AD_ALERTS.name,
        process_batch,
    )


def stream_crawl_health(
    warehouse: Warehouse, inbox: str, window: str = HEALTH_WINDOW
) -> None:
    """Update :data:`CRAWL_HEALTH` with response, failure and entry counts per window and poll.

    Processed response IDs are stored in a table that is committed with the counts. Unlike Spark's
    streaming deduplication, this drops a response's duplicates before they are shuffled to one task.
    """

    def process_batch(pages: DataFrame) -> None:
        processed_ids = warehouse.read(COUNTED_RESPONSES)
        with Scratch(
            warehouse.spark, "health"
        ) as scratch, warehouse.transaction() as txn:
            new_responses = scratch.keep(
                summarize_responses(pages).join(processed_ids, "response_id", "anti")
            )
            new_counts = new_responses.groupBy(
                F.window("captured_at", window), "batch_id"
            ).agg(*response_counts(), F.col("window.start").alias("window_start"))
            grouped = union_by_name(warehouse.read(CRAWL_HEALTH), new_counts).groupBy(
                *CRAWL_HEALTH.key
            )
            count_cols = (
                name for name in CRAWL_HEALTH.columns if name not in CRAWL_HEALTH.key
            )
            txn.overwrite(
                CRAWL_HEALTH, grouped.agg(*(F.sum(c).alias(c) for c in count_cols))
            )
            txn.append(COUNTED_RESPONSES, new_responses)

    drain(
        read_inbox(warehouse.spark, inbox, ARCHIVE_PAGES),
        warehouse,
        CRAWL_HEALTH.name,
        process_batch,
    )
