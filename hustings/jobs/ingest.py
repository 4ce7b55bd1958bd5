"""Jobs that incrementally ingest landed polls into the store.

The effect of a sighting depends on all earlier sightings, but responses can arrive late and polls
can finish out of order. Each response is therefore parsed once, on receipt, and persisted. If an
applied poll changes, the store rolls back to a restore point before that poll and replays all
subsequent polls. The result always matches a single run over all landed data.

A poll is always applied with the settings in effect when it was first received, so a replay never
removes an ad. New responses are detected with a narrow ledger table, and a poll's stored entries
are read only when it is replayed. Change detection uses a stored digest of each ad, which avoids
reading stored ad text. Audience rows are read only from the affected partitions.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.config import Scope
from hustings.operators.activity import (
    latest_batch,
    is_active_or_unknown,
    record_batch,
    record_sightings,
    update_activity,
)
from hustings.operators.changes import (
    apply_changes,
    classify_changes,
    explode_demographics,
    explode_regions,
    get_latest_changes,
    new_keywords,
    replace_rows_of_ads,
    stored_digests,
    attach_sighting_content,
    with_content_hashes,
)
from hustings.operators.relational import union_by_name
from hustings.operators.responses import (
    incomplete_polls,
    collect_poll_ids,
    select_logged_scope,
    summarize_entries,
)
from hustings.schemas import (
    AD_DEMOGRAPHICS,
    AD_DIGESTS,
    AD_KEYWORDS,
    AD_REGIONS,
    AD_STATE,
    ADS,
    POLL_LOG,
    POLLS_PER_RANGE,
    QUARANTINED_RESPONSES,
    RECEIVED_ENTRIES,
    RESPONSE_LEDGER,
    SIGHTING_LOG,
)
from hustings.sources.ad_state import with_next_version, read_state, update_state
from hustings.sources.archive import (
    deduplicate_sightings,
    select_rejected_records,
    select_sightings,
    parse_and_validate_entries,
)
from hustings.sources.scratch import Scratch
from hustings.sources.warehouse import RESTORE_POINTS, Transaction, Warehouse

logger = logging.getLogger(__name__)

# Recent restore points to retain. The first is also retained, to handle arbitrarily late responses.
RECENT_RESTORE_POINTS = 8

_ORDER_DEPENDENT = (ADS, AD_STATE, AD_DIGESTS, AD_REGIONS, AD_DEMOGRAPHICS, AD_KEYWORDS)
_LAST_APPLIED = "last_applied_poll"


@dataclass(frozen=True)
class _IngestBatch:
    """The ids of the new responses and the updated poll log (one row per poll)."""

    response_ids: DataFrame
    log: pa.Table

    @cached_property
    def polls(self) -> DataFrame:
        return self.response_ids.sparkSession.createDataFrame(self.log)

    def ids(self, predicate: Callable[[dict], object]) -> list[int]:
        """Return the sorted ids of the polls whose log row matches ``predicate``."""
        return sorted(poll["id"] for poll in self.log.to_pylist() if predicate(poll))

    def tracked(self, entries: DataFrame) -> DataFrame:
        """Return the sightings in ``entries`` that are within their poll's scope."""
        sightings = select_sightings(entries)
        scoped_ids = self.ids(lambda poll: poll["scope"])
        return select_logged_scope(sightings, self.polls) if scoped_ids else sightings


@dataclass(frozen=True)
class _IngestPlan:
    """The ``polls`` to apply: every logged poll from ``first_poll`` onwards.

    Attributes:
        incomplete: Polls that must not mark unseen ads as stopped.
        undone: Ads with a change that was reverted by the rollback. They get a new revision even
            if no poll updates them in this run.
    """

    polls: DataFrame
    first_poll: int
    incomplete: DataFrame | None
    undone: DataFrame


def ingest_batch(
    warehouse: Warehouse,
    pages: DataFrame,
    polls: DataFrame,
    scope: Scope | None = None,
    finished_only: bool = False,
    guard_incomplete: bool = False,
) -> list[int]:
    """Ingest new data from ``pages`` and ``polls`` and return the ids of the applied polls.

    Either input may contain all landed data or only the latest increment. The store is updated
    once, regardless of the number of polls. The ads, their details, the sighting log, the
    quarantine and the poll log are committed atomically.

    Args:
        scope: For new polls, ignore sightings outside this scope. By default all are included.
        finished_only: Defer new polls without an end time to a later run.
        guard_incomplete: Prevent incomplete new polls from marking unseen ads as stopped.
    """
    batch = _find_new_responses(
        warehouse, pages, polls, scope, finished_only, guard_incomplete
    )
    pending_ids = batch.ids(lambda poll: not poll["applied"])
    if not pending_ids:
        return []
    restore_points = _find_restore_points(warehouse, before=pending_ids[0])
    commit, last_poll_id = list(restore_points.items())[-1]
    batch_ids = batch.ids(
        lambda poll: last_poll_id is None or poll["id"] > last_poll_id
    )
    reverted_ads = changed_ads(warehouse, since=int(commit))
    with (
        Scratch(warehouse.spark, "ingest") as scratch,
        warehouse.rewound(_ORDER_DEPENDENT, int(commit)),
        warehouse.transaction() as txn,
    ):
        txn.overwrite(
            POLL_LOG, batch.polls.withColumn("applied", F.lit(True)).coalesce(1)
        )
        txn.set_mark(RESTORE_POINTS, restore_points)
        txn.set_mark(_LAST_APPLIED, batch_ids[-1])
        _start_response_write(warehouse, txn, scratch, pages, batch)
        digests = _read_digests(warehouse, scratch)
        entries = _log_received_responses(warehouse, txn, batch)
        previously_received_ids = batch.ids(
            lambda poll: poll["arrived"] < poll["responses"]
        )
        if replay_ids := sorted(set(batch_ids).intersection(previously_received_ids)):
            entries = entries.unionByName(_read_stored_entries(warehouse, replay_ids))
        sightings = batch.tracked(entries)
        txn.append(AD_KEYWORDS, new_keywords(warehouse.read(AD_KEYWORDS), sightings))
        polls = batch.polls.filter(F.col("id").isin(batch_ids))
        incomplete = _find_incomplete_polls(
            entries, polls, batch.ids(lambda poll: poll["guarded"])
        )
        plan = _IngestPlan(polls, batch_ids[0], incomplete, reverted_ads)
        _update_ads(warehouse, txn, scratch, sightings, digests, plan)
    logger.info("applied polls %s", batch_ids)
    return batch_ids


def log_sightings(warehouse: Warehouse, pages: DataFrame, polls: DataFrame) -> int:
    """Store new responses and log their sightings without applying them; return the next poll id."""
    batch = _find_new_responses(warehouse, pages, polls)
    with Scratch(warehouse.spark, "receive") as scratch, warehouse.transaction() as txn:
        txn.overwrite(POLL_LOG, batch.polls.coalesce(1))
        _start_response_write(warehouse, txn, scratch, pages, batch)
        _log_received_responses(warehouse, txn, batch)
        next_id = latest_batch(polls).first()["next_batch_id"]
    logger.info("the next poll gets id %d", next_id)
    return next_id


def changed_ads(warehouse: Warehouse, since: int) -> DataFrame:
    """Return the ``id`` of each ad that polls changed or restated after commit ``since``."""
    revised = read_state(warehouse, ADS).filter(F.col("revision") > since).select("id")
    return revised if since < warehouse.commit_number else revised.limit(0)


def poll_summary(warehouse: Warehouse) -> DataFrame:
    """Return the state (open or closed) and stored row counts of each received poll."""
    ads = read_state(warehouse, ADS)
    sources = {
        "sightings": warehouse.read(SIGHTING_LOG),
        "ad_rows": ads,
        "stopped_ads": ads.filter("NOT active"),
        "region_rows": warehouse.read(AD_REGIONS),
        "demographic_rows": warehouse.read(AD_DEMOGRAPHICS),
        "keyword_rows": warehouse.read(AD_KEYWORDS),
    }
    tagged = (
        df.select("batch_id", F.lit(name).alias("kind")) for name, df in sources.items()
    )
    counts = (
        union_by_name(*tagged).groupBy("batch_id").pivot("kind", list(sources)).count()
    )
    polls = warehouse.read(POLL_LOG).selectExpr(
        "id AS batch_id", "IF(end_time IS NULL, 'open', 'closed') AS state", "responses"
    )
    return polls.join(counts, "batch_id", "left").fillna(0, list(sources))


def _find_new_responses(
    warehouse: Warehouse,
    pages: DataFrame,
    polls: DataFrame,
    scope: Scope | None = None,
    finished_only: bool = False,
    guarded: bool = False,
) -> _IngestBatch:
    join_keys = ["batch_id", "response_id"]
    new_ids = pages.select(join_keys).distinct()
    if warehouse.folders(RESPONSE_LEDGER):
        new_ids = new_ids.join(
            _read_response_log(warehouse, collect_poll_ids(pages, "batch_id")),
            join_keys,
            "left_anti",
        )
    poll_log = record_batch(warehouse.read(POLL_LOG), polls, new_ids, scope, guarded)
    if finished_only:
        poll_log = poll_log.filter("end_time IS NOT NULL OR responses > arrived")
    return _IngestBatch(new_ids, poll_log.toArrow())


def _read_response_log(warehouse: Warehouse, batch_ids: Sequence[int]) -> DataFrame:
    """Read the response ledger for the given polls, pruning all other partitions."""
    poll_ranges = {
        math.trunc(Fraction(batch_id, POLLS_PER_RANGE)) for batch_id in batch_ids
    }
    poll_filter = F.col("poll_range").isin(poll_ranges) & F.col("batch_id").isin(
        batch_ids
    )
    return warehouse.scan(RESPONSE_LEDGER).filter(poll_filter)


def _read_stored_entries(warehouse: Warehouse, batch_ids: Sequence[int]) -> DataFrame:
    """Read the given polls' stored entries, scanning only files from the runs that wrote them."""
    receipts = (
        _read_response_log(warehouse, batch_ids).select("receipt").distinct().collect()
    )
    receipt_filter = F.col("receipt").isin([row["receipt"] for row in receipts])
    return warehouse.scan(RECEIVED_ENTRIES).filter(
        receipt_filter & F.col("batch_id").isin(batch_ids)
    )


def _find_restore_points(warehouse: Warehouse, before: int) -> dict[str, int | None]:
    """Return restore points preceding poll ``before`` as {commit: last poll id}, oldest first."""
    current_point = {str(warehouse.commit_number): warehouse.mark(_LAST_APPLIED)}
    points = (warehouse.mark(RESTORE_POINTS, {}) | current_point).items()
    eligible = [
        (commit, poll) for commit, poll in points if poll is None or poll < before
    ]
    return dict(eligible[:1] + eligible[-RECENT_RESTORE_POINTS:])


def _start_response_write(
    warehouse: Warehouse,
    txn: Transaction,
    scratch: Scratch,
    pages: DataFrame,
    batch: _IngestBatch,
) -> None:
    """Start parsing the new responses and appending them to the received entries table."""
    first_seen_ids = batch.ids(lambda poll: poll["arrived"] == poll["responses"])
    new_pages = pages.filter(F.col("batch_id").isin(first_seen_ids))
    if resumed_ids := batch.ids(lambda poll: 0 < poll["arrived"] < poll["responses"]):
        is_resumed = F.col("batch_id").isin(resumed_ids)
        late_ids = scratch.keep(
            batch.response_ids.filter(is_resumed).select("response_id")
        )
        new_pages = new_pages.unionByName(
            pages.filter(is_resumed).join(late_ids, "response_id", "left_semi")
        )
    receipt = F.lit(warehouse.commit_number + 1)
    txn.append(
        RECEIVED_ENTRIES,
        parse_and_validate_entries(new_pages).withColumn("receipt", receipt),
    )


def _log_received_responses(
    warehouse: Warehouse, txn: Transaction, batch: _IngestBatch
) -> DataFrame:
    """Wait for the write, log responses, sightings and rejects, and return the new entries."""
    new_entries = txn.read(RECEIVED_ENTRIES).filter(
        F.col("receipt") == warehouse.commit_number + 1
    )
    txn.append(RESPONSE_LEDGER, new_entries.select(*RESPONSE_LEDGER.columns).distinct())
    txn.append(QUARANTINED_RESPONSES, select_rejected_records(new_entries))
    txn.append(
        SIGHTING_LOG,
        record_sightings(deduplicate_sightings(batch.tracked(new_entries))),
    )
    return new_entries


def _find_incomplete_polls(
    entries: DataFrame, polls: DataFrame, guarded: Sequence[int]
) -> DataFrame | None:
    """Return the ``guarded`` polls that are incomplete, or None if no poll is guarded."""
    if not guarded:
        return None
    summaries = summarize_entries(entries.filter(F.col("batch_id").isin(guarded)))
    return incomplete_polls(summaries, polls.filter(F.col("id").isin(guarded)))


def _read_digests(warehouse: Warehouse, scratch: Scratch) -> DataFrame:
    """Read the ad digests, computing them from the store only if no poll has written them yet."""
    if warehouse.has(AD_DIGESTS):
        return warehouse.read(AD_DIGESTS)
    ads = warehouse.read(ADS, derive=with_content_hashes)
    audiences = warehouse.read(AD_REGIONS), warehouse.read(AD_DEMOGRAPHICS)
    return scratch.keep(stored_digests(ads, *audiences))


def _update_digests(
    warehouse: Warehouse, txn: Transaction, existing: DataFrame, changes: DataFrame
) -> None:
    updates = changes.withColumn("audience_polls", F.array("batch_id")).select(
        *AD_DIGESTS.columns
    )

    def upsert(digests: DataFrame) -> DataFrame:
        return digests.join(updates, "id", "left_anti").unionByName(updates)

    if warehouse.has(AD_DIGESTS):
        txn.rewrite(AD_DIGESTS, existing.join(updates, "id", "left_semi"), upsert)
    else:
        txn.overwrite(AD_DIGESTS, upsert(existing))


def _update_ads(
    warehouse: Warehouse,
    txn: Transaction,
    scratch: Scratch,
    sightings: DataFrame,
    digests: DataFrame,
    plan: _IngestPlan,
) -> None:
    """Append a version of each changed ad, replace its audience rows and update active status."""
    sighted_ids = sightings.select("id").distinct()
    matched_digests = digests.join(sighted_ids, "id", "left_semi")
    changes = scratch.keep(
        get_latest_changes(classify_changes(sightings, matched_digests), "digest")
    )
    _update_digests(warehouse, txn, digests, changes)
    changes = with_next_version(warehouse, changes)
    is_updated = ~F.col("uploaded") & (F.col("batch_id") >= plan.first_poll)

    def apply_polls(ads: DataFrame) -> DataFrame:
        ads = apply_changes(ads, changes)
        ads = update_activity(
            ads, record_sightings(sightings), plan.polls, plan.incomplete
        )
        flagged = ads.join(plan.undone.withColumn("undone", F.lit(True)), "id", "left")
        revision = F.when(is_updated | F.col("undone"), warehouse.commit_number + 1)
        return flagged.withColumn("revision", F.coalesce(revision, "revision"))

    state = read_state(warehouse, ADS)
    affected = state.join(sighted_ids.union(plan.undone), "id", "left_semi")
    update_state(
        warehouse,
        txn,
        ADS,
        state.filter(is_active_or_unknown()).unionByName(affected),
        apply_polls,
    )
    new_versions = scratch.keep(attach_sighting_content(changes, sightings, "version"))
    null_state_cols = dict.fromkeys(
        ("active", "became_inactive", "uploaded"), F.lit(None)
    )
    content = new_versions.withColumns(
        {"capture_date_time": F.col("captured_at"), **null_state_cols}
    )
    txn.append(ADS.content, content)
    replaced_digests = digests.join(changes, "id", "left_semi")
    stale_batches = replaced_digests.select(
        F.explode("audience_polls").alias("batch_id")
    )
    for table, explode in (
        (AD_REGIONS, explode_regions),
        (AD_DEMOGRAPHICS, explode_demographics),
    ):
        replace_rows = partial(
            replace_rows_of_ads, ads=new_versions, fresh=explode(new_versions)
        )
        txn.rewrite(table, stale_batches, replace_rows)
