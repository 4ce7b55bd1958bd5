"""Queries that parse landed archive responses and merge them into the store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hustings import schemas
from hustings.config import Scope
from hustings.jobs.history import write_history
from hustings.jobs.ingest import ingest_batch
from hustings.jobs.setup import bootstrap_store, row_counts
from hustings.operators import changes, responses, versions
from hustings.operators.activity import record_sightings, update_activity
from hustings.plans.inputs import Inputs, new_warehouse, now
from hustings.sources.archive import (
    select_rejected_records,
    read_sightings,
    parse_and_validate_entries,
)
from hustings.sources.scratch import Scratch, materialize
from hustings.sources.warehouse import overwrite_table

_SIGHTING = ("response_id", "list_pos", "batch_id")


def ingest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ads from all landed polls, update their active status and return the ads table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(*schemas.AD_TABLES)
    ingest_batch(warehouse, inputs.pages, inputs.polls)
    return warehouse.read(schemas.ADS)


def bootstrap_ad_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed polls into a new store and return each table's row count."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    bootstrap_store(warehouse, inputs.pages, inputs.polls, now())
    return row_counts(warehouse, (*schemas.AD_TABLES, schemas.SEARCH_TERMS))


def parse_ad_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat, typed row per occurrence of an ad in a response."""
    return read_sightings(Inputs(spark, data_dir).pages).selectExpr(
        *_SIGHTING,
        "search_term",
        "captured_at",
        *schemas.AD_CONTENT,
        "size(regions) AS region_count",
        "size(demographics) AS demographic_count",
    )


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and entries with a reason; bodies are stored, not returned."""
    rejected = select_rejected_records(
        parse_and_validate_entries(Inputs(spark, data_dir).pages, fields=())
    )
    return overwrite_table(
        new_warehouse(spark), schemas.QUARANTINED_RESPONSES, rejected
    ).drop("body")


def audit_poll_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetch counts, failures and pagination completeness per poll and search term."""
    inputs = Inputs(spark, data_dir)
    return responses.audit_pages(inputs.pages, inputs.polls)


def select_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter sightings to the tracked country, ad type, status, search terms and platforms."""
    inputs = Inputs(spark, data_dir)
    sightings = read_sightings(inputs.pages, ("page_id", "funding_entity", "platforms"))
    in_scope = responses.select_scope(sightings, inputs.polls, Scope())
    return in_scope.select(*_SIGHTING, "search_term", "id", "page_id", "funding_entity")


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sighting as new, changed or unchanged, and list the changed fields."""
    classified = _classify_sightings(Inputs(spark, data_dir))
    return classified.select(*_SIGHTING, "id", "status", "changed_fields")


def merge_ad_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional audience shares after merging the landed polls."""
    inputs = Inputs(spark, data_dir)
    return _merge_audience(
        inputs, schemas.AD_REGIONS, "regions", changes.explode_regions
    )


def merge_ad_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audience shares by age and gender after merging the landed polls."""
    inputs = Inputs(spark, data_dir)
    table = schemas.AD_DEMOGRAPHICS
    return _merge_audience(inputs, table, "demographics", changes.explode_demographics)


def merge_ad_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search terms that have matched each ad after merging the landed polls."""
    inputs = Inputs(spark, data_dir)
    sightings = read_sightings(inputs.pages, fields=(), keep_copies=True)
    merged = changes.add_keywords(inputs.keywords, sightings)
    return overwrite_table(new_warehouse(spark), schemas.AD_KEYWORDS, merged)


def guarded_ad_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's active status, allowing only complete polls to mark missing ads inactive."""
    inputs = Inputs(spark, data_dir)
    pages, polls = inputs.pages, inputs.polls
    classified = materialize(
        _classify_sightings(inputs).select(*_SIGHTING, "id", "status"), "statuses"
    )
    stored = inputs.ads.select(
        "id", "active", "became_inactive", "batch_id", "uploaded"
    )
    ads = update_activity(
        changes.apply_changes(stored, changes.get_latest_changes(classified)),
        record_sightings(classified),
        responses.landed_polls(polls, pages),
        responses.incomplete_polls(responses.summarize_responses(pages), polls),
    )
    return ads.drop("uploaded")


def ignored_time_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads with stale delivery times, as time changes alone do not trigger an update."""
    inputs = Inputs(spark, data_dir)
    sightings = read_sightings(inputs.pages, keep_copies=True)
    return versions.ignored_time_changes(sightings, inputs.stored_versions())


def ad_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every ad version in full and return a summary of each with its validity period."""
    inputs = Inputs(spark, data_dir)
    history = write_history(
        new_warehouse(spark), inputs.stored_versions(), inputs.pages
    )
    version_columns = (
        "version_no",
        "valid_from",
        "valid_to",
        "is_current",
        "batch_id",
        "changed_fields",
    )
    return history.select(
        "id", *version_columns, "funding_entity", "page_name", *schemas.BOUNDS
    )


def _classify_sightings(inputs: Inputs) -> DataFrame:
    sightings = read_sightings(inputs.pages, keep_copies=True)
    return changes.classify_changes(sightings, inputs.stored_versions())


def _merge_audience(
    inputs: Inputs,
    table: schemas.Table,
    column: str,
    explode: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    with Scratch(inputs.spark, column) as scratch:
        updates = scratch.keep(
            changes.get_latest_changes(_classify_sightings(inputs), column)
        )
        merged = changes.replace_rows_of_ads(
            inputs.read(table), updates, explode(updates)
        )
        return overwrite_table(new_warehouse(inputs.spark), table, merged)
