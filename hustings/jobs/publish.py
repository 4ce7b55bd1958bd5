"""Jobs that publish pending rows from the store to the reporting layer.

Rows are marked as uploaded in a separate commit after the one that publishes them. A failure
between the two leaves them pending, and a retry simply replaces their published copies.

A late response or end time can give a stored row the id of an earlier poll. Published rows are
therefore superseded by revision rather than by poll, so any number of incremental publishes
produces the same rows as a single publish at the end.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings import schemas
from hustings.config import ReportRules
from hustings.operators.changes import replace_rows_of_ads, filter_details_by_ads
from hustings.operators.delivery import day_spine, delivery_bounds
from hustings.operators.publishing import (
    drop_superseded_among,
    pending_revisions,
    mark_published,
    merge_revisions,
    pending_rows,
    publishable_affiliations,
)
from hustings.operators.quality import duplicate_keys, require_non_null
from hustings.operators.relational import union_by_name
from hustings.sources.ad_state import read_state, update_state
from hustings.sources.csv_files import ROWS_PER_FILE, read_typed_csv, write_chunked_csv
from hustings.sources.scratch import Scratch
from hustings.sources.warehouse import Transaction, Warehouse


class Detail(NamedTuple):
    """The stored and published tables for one kind of ad detail, and its label column."""

    stored: schemas.Table
    published: schemas.Table
    label: str

    @property
    def mark(self) -> str:
        """The key of the watermark holding the last commit reflected in the published table."""
        return f"{self.published.name}_through"


DETAILS = {
    "keyword": Detail(schemas.AD_KEYWORDS, schemas.PUBLISHED_KEYWORDS, "keyword"),
    "region": Detail(schemas.AD_REGIONS, schemas.PUBLISHED_REGIONS, "region"),
    "demographic": Detail(
        schemas.AD_DEMOGRAPHICS, schemas.PUBLISHED_DEMOGRAPHICS, "age"
    ),
}

_PUBLISHED_THROUGH = "published_through"

_SENT_COLUMNS = {
    "kind": "string",
    "ad_id": "bigint",
    "list_pos": "int",
    "label": "string",
    "gender": "string",
    "percentage": "double",
    "batch_id": "bigint",
}


def publish_batch(warehouse: Warehouse, rules: ReportRules) -> DataFrame:
    """Publish the calendar, labels, rates and pending ads, and return the published ads.

    The result has exactly one row per ad; duplicates from earlier loads are also removed.
    If an ad is pending only because a poll confirmed or stopped it, only its state is published.
    """
    ads = warehouse.read(schemas.ADS)
    rates = warehouse.read(schemas.EXCHANGE_RATES)
    labels = publishable_affiliations(warehouse.read(schemas.FUNDER_AFFILIATIONS))
    require_non_null(
        {schemas.PUBLISHED_ADS: pending_rows(ads), schemas.PUBLISHED_RATES: rates}
    )
    state = read_state(warehouse, schemas.ADS)
    content = warehouse.read(schemas.ADS.content)
    pending = pending_revisions(state, warehouse.mark(_PUBLISHED_THROUGH, 0))
    with Scratch(warehouse.spark, "publish") as scratch, warehouse.transaction() as txn:
        txn.set_mark(_PUBLISHED_THROUGH, warehouse.commit_number)
        txn.overwrite(schemas.CALENDAR, day_spine(delivery_bounds(ads), rules))
        txn.overwrite(schemas.PUBLISHED_AFFILIATIONS, labels)
        txn.overwrite(schemas.PUBLISHED_RATES, rates)
        merge_published(warehouse, txn, scratch, pending, content)
    with warehouse.transaction() as txn:
        update_state(warehouse, txn, schemas.ADS, pending_rows(state), _mark_sent)
    return warehouse.read(schemas.PUBLISHED_ADS)


def merge_published(
    warehouse: Warehouse,
    txn: Transaction,
    scratch: Scratch,
    sent: DataFrame,
    content: DataFrame,
) -> None:
    """Merge ``sent`` (one state row per ad) into the published ads using :func:`merge_revisions`.

    Any unpublished ``version`` is read from ``content``, treating a null version as 0.
    """
    table = schemas.PUBLISHED_ADS
    state = read_state(warehouse, table)
    stored = warehouse.read(table.content)
    stale = state.join(sent, "id", "left_semi")
    update_state(warehouse, txn, table, stale, lambda df: merge_revisions(df, sent))
    if warehouse.has(table.state):
        missing = sent.join(stored, ["id", "version"], "left_anti")
        txn.append(
            table.content,
            _filter_versions(_read_version_rows(content, missing), missing),
        )
    else:
        duplicate_ids = scratch.keep(duplicate_keys(state, "id").select("id"))
        updates = _filter_versions(content, sent).select(stored.columns)
        txn.overwrite(
            table.content,
            drop_superseded_among(stored, duplicate_ids).unionByName(updates),
        )


def publish_details(
    warehouse: Warehouse, kinds: Collection[str] = tuple(DETAILS)
) -> DataFrame:
    """Publish and return the pending rows of the selected :data:`DETAILS`.

    A missing published table is initialised with the rows already marked as uploaded. If an ad has
    any pending row, its full stored list replaces the published one. If its stored list has become
    empty, its published rows are deleted. A table populated by another loader gets a one-time
    backfill of the lists of all stored ads.
    """
    details = {kind: DETAILS[kind] for kind in kinds}
    if not details:
        raise ValueError(f"choose at least one of {', '.join(DETAILS)}")
    pending = {
        kind: pending_rows(warehouse.read(details[kind].stored)) for kind in details
    }
    require_non_null(
        {detail.published: pending[kind] for kind, detail in details.items()}
    )
    with Scratch(warehouse.spark, "details") as scratch, warehouse.transaction() as txn:
        for detail in details.values():
            txn.set_mark(detail.mark, warehouse.commit_number)
            if warehouse.has(detail.published):
                _merge_details(warehouse, txn, scratch, detail)
            else:
                txn.overwrite(detail.published, warehouse.read(detail.stored))
    _mark_uploaded(warehouse, [detail.stored for detail in details.values()])
    return union_by_name(*(_to_sent_schema(kind, pending[kind]) for kind in details))


def published_summary(warehouse: Warehouse) -> DataFrame:
    """Return the status, published detail counts and aggregated facts of each published ad."""
    tables = {f"{kind}_rows": detail.published for kind, detail in DETAILS.items()}
    tables["fact_days"] = schemas.DAILY_FACTS
    tagged = (
        warehouse.read(table).withColumn(name, F.lit(1))
        for name, table in tables.items()
    )
    metric_cols = [*tables, "spend_gbp_mid"]
    sums = (F.sum(name).alias(name) for name in metric_cols)
    party = F.max("affiliation_party").alias("affiliation_party")
    ad_metrics = (
        union_by_name(*tagged).groupBy(F.col("ad_id").alias("id")).agg(party, *sums)
    )
    status_cols = ("id", "batch_id", "active", "became_inactive", "funding_entity")
    ads = warehouse.read(schemas.PUBLISHED_ADS).select(*status_cols)
    return ads.join(ad_metrics, "id", "left").fillna(0, metric_cols)


def transfer_ads(
    ads: DataFrame, target: Warehouse, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Export pending ads to CSV, load them into ``target`` and return the loaded table.

    Each export uses a new folder, so earlier files are never reloaded. A malformed record, or one
    without an id or capture time, fails the load and leaves the table unchanged.
    """
    table = schemas.TRANSFERRED_ADS
    folder = target.new_folder("ad_exports")
    write_chunked_csv(pending_rows(ads), folder, table.columns, rows_per_file)
    return load_csv(target, table, folder)


def load_csv(warehouse: Warehouse, table: schemas.Table, folder: str) -> DataFrame:
    """Overwrite a table from a folder of CSV files, failing if any record is invalid."""
    with warehouse.transaction() as txn:
        txn.overwrite(table, read_typed_csv(warehouse.spark, folder, table))
        require_non_null({table: txn.read(table)})
    return warehouse.read(table)


def _read_version_rows(content: DataFrame, version_keys: DataFrame) -> DataFrame:
    """Return all rows of the given versions. Each is one write, so other files are skipped."""
    versions = [
        row["version"] for row in version_keys.select("version").distinct().collect()
    ]
    return content.filter(
        F.col("version").isin(versions) | F.isnull("version") & F.lit(0 in versions)
    )


def _filter_versions(content: DataFrame, version_keys: DataFrame) -> DataFrame:
    return content.fillna({"version": 0}).join(
        version_keys, ["id", "version"], "left_semi"
    )


def _merge_details(
    warehouse: Warehouse, txn: Transaction, scratch: Scratch, detail: Detail
) -> None:
    """Replace the published detail rows of stale ads.

    The stale ids are materialized first so that, if there are few, neither table is shuffled.
    """
    stored = warehouse.read(detail.stored)
    published = warehouse.read(detail.published)
    # An ad whose list has become empty has no pending row, so detect it by its new version.
    has_new_version = F.coalesce("version", F.lit(0)) > warehouse.mark(detail.mark, -1)
    changed_ids = (
        read_state(warehouse, schemas.ADS).filter(has_new_version).select("id")
    )
    stale_ids = scratch.keep(
        changed_ids.union(pending_rows(stored).select("ad_id")).distinct()
    )
    updates = filter_details_by_ads(stored, stale_ids).drop("uploaded")
    replace_rows = partial(replace_rows_of_ads, ads=stale_ids, fresh=updates)
    txn.rewrite(
        detail.published, filter_details_by_ads(published, stale_ids), replace_rows
    )


def _mark_sent(state: DataFrame) -> DataFrame:
    return mark_published(state.withColumn("sent", F.expr("sent OR NOT uploaded")))


def _mark_uploaded(warehouse: Warehouse, tables: Collection[schemas.Table]) -> None:
    with warehouse.transaction() as txn:
        for table in tables:
            txn.rewrite(table, pending_rows(warehouse.read(table)), mark_published)


def _to_sent_schema(kind: str, rows: DataFrame) -> DataFrame:
    rows = rows.withColumns({"kind": F.lit(kind), "label": F.col(DETAILS[kind].label)})
    existing_cols = set(rows.columns)
    return rows.selectExpr(
        *(
            name if name in existing_cols else f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in _SENT_COLUMNS.items()
        )
    )
