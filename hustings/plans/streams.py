"""Queries that backfill a streaming job from a stored table and return its output.

The table is replayed in several batches, and the job resumes from its checkpoint for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings import schemas
from hustings.config import ReportRules
from hustings.plans.inputs import RULES, Inputs, new_warehouse
from hustings.sources.archive import ARRIVAL_ORDER
from hustings.streaming import polls, responses, uploads
from hustings.streaming.inbox import replay


def stream_polls(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Apply each completed poll as its record arrives and return the daily totals."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(*schemas.AD_TABLES, *schemas.DIMENSIONS)
    for inbox in replay(inputs.polls, "id"):
        polls.stream_polls(warehouse, inbox, inputs, rules)
    return warehouse.read(schemas.DAILY_TOTALS)


def stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed: sightings that are new or differ from the ad's previous sighting."""
    warehouse = new_warehouse(spark)
    for inbox in replay(Inputs(spark, data_dir).pages, "batch_id"):
        responses.stream_changes(warehouse, inbox)
    version_cols = ("id", "version_no", "status", "changed_fields", *ARRIVAL_ORDER)
    return warehouse.read(responses.CHANGE_FEED).select(
        *version_cols, "funding_entity", *schemas.BOUNDS
    )


def stream_new_ad_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per ad not already in the store, with its funder's labels."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    for inbox in replay(inputs.pages, "batch_id"):
        responses.stream_new_ad_alerts(warehouse, inbox, inputs.ads, inputs.labels)
    return warehouse.read(responses.NEW_AD_ALERTS)


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawler's response, failure and entry counts per 15-minute window and poll."""
    warehouse = new_warehouse(spark)
    for inbox in replay(Inputs(spark, data_dir).pages, "batch_id"):
        responses.stream_crawl_health(warehouse, inbox)
    return warehouse.read(responses.CRAWL_HEALTH)


def stream_publish_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert uploads, which may be duplicated or late, and return the latest row per ad."""
    warehouse = new_warehouse(spark)
    for inbox in replay(Inputs(spark, data_dir).published_ads, "batch_id"):
        uploads.stream_publish_ads(warehouse, inbox)
    return warehouse.read(schemas.PUBLISHED_ADS)


def stream_funder_totals(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return each funder's ad count, spend and threshold status, updated as ads are revised."""
    warehouse = new_warehouse(spark)
    for inbox in replay(Inputs(spark, data_dir).published_ads, "batch_id"):
        uploads.stream_funder_totals(warehouse, inbox, rules.funder_threshold)
    return warehouse.read(uploads.FUNDER_TOTALS).drop("exact_spend")
