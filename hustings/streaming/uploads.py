"""Streaming jobs over uploaded ads, which may contain duplicates and arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.ranges import EXACT_TOTAL, as_bigint
from hustings.jobs.publish import merge_published
from hustings.operators.publishing import drop_superseded, merge_uploads
from hustings.operators.relational import union_by_name
from hustings.schemas import BY_POLL_RANGE, PUBLISHED_ADS, Table
from hustings.sources.ad_state import with_next_version
from hustings.sources.scratch import Scratch
from hustings.sources.warehouse import Warehouse
from hustings.streaming.inbox import drain, read_inbox

_COUNTS = {"ad_count": "bigint", "active_ads": "bigint", "exact_spend": EXACT_TOTAL}

FUNDER_TOTALS = Table(
    "funder_totals",
    {"funding_entity": "string", **_COUNTS, "spend": "bigint", "is_large": "boolean"},
    key=("funding_entity",),
)

# Each ad's current contribution to its funder's totals, stored so that it can be retracted.
AD_CONTRIBUTIONS = Table(
    "ad_contributions",
    {"id": "bigint", "batch_id": "bigint", "funding_entity": "string", **_COUNTS},
    key=("id",),
    partitions=(BY_POLL_RANGE,),
)


def stream_publish_ads(warehouse: Warehouse, inbox: str) -> None:
    """Upsert uploads into the published ads, keeping each ad's row from its latest poll."""

    def process_batch(uploads: DataFrame) -> None:
        with Scratch(
            warehouse.spark, "uploads"
        ) as scratch, warehouse.transaction() as txn:
            latest_uploads = scratch.keep(
                with_next_version(warehouse, drop_superseded(uploads))
            )
            upload_state = latest_uploads.select(
                "id", "version", "batch_id", "active", "became_inactive"
            )
            merge_published(warehouse, txn, scratch, upload_state, latest_uploads)

    drain(
        read_inbox(warehouse.spark, inbox, PUBLISHED_ADS),
        warehouse,
        PUBLISHED_ADS.name,
        process_batch,
    )


def stream_funder_totals(warehouse: Warehouse, inbox: str, threshold: int) -> None:
    """Incrementally update :data:`FUNDER_TOTALS` with deltas from new or changed ads only."""
    contributions = read_inbox(warehouse.spark, inbox, PUBLISHED_ADS).selectExpr(
        "id",
        "batch_id",
        "funding_entity",
        "1L AS ad_count",
        "IF(active, 1L, 0L) AS active_ads",
        f"CAST(coalesce(spend_upper, 0) AS {EXACT_TOTAL}) AS exact_spend",
    )

    def process_batch(batch_df: DataFrame) -> None:
        existing_df = warehouse.read(AD_CONTRIBUTIONS)
        latest_df = drop_superseded(batch_df)
        deltas = _compute_deltas(existing_df, latest_df)
        totals = (
            union_by_name(warehouse.read(FUNDER_TOTALS), deltas)
            .groupBy("funding_entity")
            .agg(*(F.sum(name).alias(name) for name in _COUNTS))
            .filter("ad_count > 0")
            .withColumn("spend", as_bigint(F.col("exact_spend")))
        )
        is_large = F.col("funding_entity").isNotNull() & (F.col("spend") > threshold)
        with warehouse.transaction() as txn:
            txn.overwrite(FUNDER_TOTALS, totals.withColumn("is_large", is_large))
            affected_df = existing_df.join(latest_df, "id", "left_semi")
            txn.rewrite(
                AD_CONTRIBUTIONS, affected_df, lambda df: merge_uploads(df, batch_df)
            )

    drain(contributions, warehouse, FUNDER_TOTALS.name, process_batch)


def _compute_deltas(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return each new or updated ad's contribution and a retraction of its previous one."""

    def build_delta(side: str, sign: int) -> Column:
        counts = ((F.col(f"{side}.{name}") * sign).alias(name) for name in _COUNTS)
        return F.struct(f"{side}.funding_entity", *counts)

    return (
        incoming_df.alias("new")
        .join(existing_df.alias("old"), "id", "left")
        .filter("old.batch_id IS NULL OR old.batch_id < new.batch_id")
        .select(F.inline(F.array(build_delta("new", 1), build_delta("old", -1))))
    )
