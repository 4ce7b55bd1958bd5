"""Auditing crawler responses for poll completeness and filtering sightings by scope."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.config import Scope
from hustings.operators.relational import skew_safe_join, union_by_name
from hustings.schemas import POLL_LOG
from hustings.sources.archive import deduplicate_responses, parse_pages

_SUMMARY_COLUMNS = (
    "response_id",
    "batch_id",
    "crawl_id",
    "search_term",
    "captured_at",
    "fault",
    "error_message",
    "entry_count",
    "ends_crawl",
)


def summarize_responses(pages: DataFrame) -> DataFrame:
    """Return one summary row per distinct response."""
    return deduplicate_responses(
        parse_pages(pages, fields=()).select(*_SUMMARY_COLUMNS)
    )


def summarize_entries(entries: DataFrame) -> DataFrame:
    """Return the same rows as :func:`summarize_responses`, from already parsed responses."""
    return deduplicate_responses(
        entries.filter("coalesce(list_pos, 0) = 0").select(*_SUMMARY_COLUMNS)
    )


def response_counts() -> list[Column]:
    """Return aggregates that count responses, failures and ad entries over response summaries."""
    return [
        F.count("*").alias("responses"),
        F.count_if(F.col("fault") == "unreadable_body").alias("unreadable"),
        F.count_if(F.col("fault") == "error_response").alias("errors"),
        F.sum("entry_count").alias("ad_entries"),
    ]


def collect_poll_ids(df: DataFrame, column: str) -> list[int]:
    """Collect a column's distinct poll ids, ascending. Only one row per poll reaches the driver."""
    return sorted(row[column] for row in df.select(column).distinct().collect())


def landed_polls(polls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the polls that have at least one response."""
    return polls.join(pages.selectExpr("batch_id AS id").distinct(), "id", "left_semi")


def polled_terms(polls: DataFrame) -> DataFrame:
    """Return one row per ``batch_id`` and ``search_term`` configured for that poll."""
    return polls.selectExpr(
        "id AS batch_id",
        "explode(array_distinct(array_compact(search_terms))) AS search_term",
    )


def audit_pages(pages: DataFrame, polls: DataFrame) -> DataFrame:
    """Return response and failure counts and a ``complete`` flag per landed poll and search term.

    A term is complete if it had no errors and each of its crawls ended on a page with no
    next-page link. A term that was configured but never fetched has zero counts and is incomplete.
    """
    return _audit_summaries(summarize_responses(pages), landed_polls(polls, pages))


def _audit_summaries(summaries: DataFrame, polls: DataFrame) -> DataFrame:
    crawls = summaries.groupBy("batch_id", "search_term", "crawl_id").agg(
        *response_counts(),
        F.max("error_message").alias("error_message"),
        F.max_by("ends_crawl", "response_id").alias("reached_end"),
    )
    count_columns = ("responses", "unreadable", "errors", "ad_entries")
    return (
        union_by_name(crawls, polled_terms(polls))
        .groupBy("batch_id", "search_term")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns),
            F.max("error_message").alias("error_message"),
            F.expr("coalesce(every(reached_end AND errors = 0), false) AS complete"),
        )
    )


def incomplete_polls(summaries: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the ``id`` of each poll with incomplete results for any of its search terms."""
    return (
        _audit_summaries(summaries, polls)
        .filter("NOT complete")
        .selectExpr("batch_id AS id")
        .distinct()
    )


def select_scope(sightings: DataFrame, polls: DataFrame, scope: Scope) -> DataFrame:
    """Keep the sightings whose request matches ``scope`` and one of their poll's search terms.

    An ad with a null or empty platform list passes the platform filter.
    """
    in_scope = sightings.filter(_matches_scope(scope_to_struct(scope)))
    return skew_safe_join(
        in_scope, polled_terms(polls), "batch_id", "search_term", how="left_semi"
    )


def select_logged_scope(sightings: DataFrame, poll_log: DataFrame) -> DataFrame:
    """Filter like :func:`select_scope` by each poll's logged ``scope``; null keeps all its rows."""
    poll_settings = poll_log.selectExpr("id AS batch_id", "scope", "search_terms")
    is_in_scope = _matches_scope(F.col("scope")) & F.expr(
        "array_contains(search_terms, search_term)"
    )
    filtered = skew_safe_join(sightings, poll_settings, "batch_id").filter(
        F.isnull("scope") | is_in_scope
    )
    return filtered.drop("scope", "search_terms")


def scope_to_struct(scope: Scope | None) -> Column:
    """Convert a scope to a struct column that matches the poll log schema."""
    scope_json = F.lit(scope and json.dumps(asdict(scope))).cast("string")
    return F.from_json(scope_json, POLL_LOG.columns["scope"])


def _matches_scope(scope: Column) -> Column:
    has_no_platforms = F.expr("coalesce(array_size(platforms), 0) = 0")
    return (
        (F.col("country") == scope["country"])
        & (F.col("ad_type") == scope["ad_type"])
        & (F.col("ad_status") == scope["ad_status"])
        & (has_no_platforms | F.arrays_overlap("platforms", scope["platforms"]))
    )
