"""Infer which ads are active from their presence or absence in poll results.

The archive does not report when an ad stops. A poll *determines activity* if it requested only
active ads and ran to completion. An ad missing from it is marked inactive as of its start time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.config import Scope
from hustings.operators.responses import scope_to_struct

_ACTIVITY_COLUMNS = ("active", "became_inactive", "batch_id", "uploaded")


def determines_activity() -> Column:
    """Return a predicate matching completed, active-only polls."""
    return F.expr("active_only AND end_time IS NOT NULL")


def number_polls(polls: DataFrame) -> DataFrame:
    """Return each poll's ``batch_id``, ``start_time`` and ``poll_no``.

    ``poll_no`` is a gapless sequence over polls that determine activity, and null for the rest.
    The window is unpartitioned, but has only one row per poll.
    """
    poll_no = F.when(
        determines_activity(),
        F.count_if(determines_activity()).over(Window.orderBy("id")),
    )
    return polls.select(
        F.col("id").alias("batch_id"), "start_time", poll_no.alias("poll_no")
    )


def latest_batch(polls: DataFrame) -> DataFrame:
    """Return one row with the highest poll id (0 if there are no polls) and the next poll id."""
    latest = polls.agg(F.expr("coalesce(max(id), 0) AS latest_batch_id"))
    return latest.selectExpr("*", "latest_batch_id + 1 AS next_batch_id")


def record_batch(
    poll_log: DataFrame,
    polls: DataFrame,
    responses: DataFrame,
    scope: Scope | None = None,
    guarded: bool = False,
) -> DataFrame:
    """Merge the latest ``polls`` metadata and the counts of new ``responses`` into the poll log.

    A poll is inserted on its first response, which fixes its ``scope`` and ``guarded`` values.
    A scoped poll also accumulates its search terms, so earlier sightings remain valid. A poll is
    open until it has an end time, which is never cleared. ``applied`` is reset when the poll
    receives a response or its metadata changes. ``arrived`` is its number of new responses.
    """
    record_sql = "struct(start_time, end_time, active_only, search_terms)"
    new_counts = responses.groupBy(F.col("batch_id").alias("id")).agg(
        F.count("*").alias("arrived")
    )
    is_stale = "given IS NULL OR given.end_time IS NULL AND logged.end_time IS NOT NULL"
    is_new = F.isnull("responses")
    merged_columns = {
        "record": F.expr(f"IF({is_stale}, logged, given)"),
        "scope": F.when(is_new, scope_to_struct(scope)).otherwise(F.col("scope")),
        "guarded": F.when(is_new, guarded).otherwise(F.col("guarded")),
    }
    logged_terms = F.when(F.col("scope").isNotNull(), F.col("logged.search_terms"))
    terms = F.coalesce(
        F.array_union(logged_terms, "record.search_terms"),
        logged_terms,
        "record.search_terms",
    )
    return (
        poll_log.selectExpr(
            "id", f"{record_sql} AS logged", "responses", "applied", "scope", "guarded"
        )
        .join(new_counts, "id", "full")
        .join(
            polls.groupBy("id").agg(F.expr(f"max({record_sql}) AS given")), "id", "left"
        )
        .withColumns(merged_columns)
        .withColumn(
            "record", F.col("record").withField("search_terms", F.array_distinct(terms))
        )
        .selectExpr(
            "id",
            "record.*",
            "coalesce(responses, 0) + coalesce(arrived, 0) AS responses",
            "applied IS TRUE AND arrived IS NULL AND record <=> logged AS applied",
            "scope",
            "guarded",
            "coalesce(arrived, 0) AS arrived",
        )
    )


def record_sightings(sightings: DataFrame) -> DataFrame:
    """Return one sighting log row per sighting, whether or not it changed its ad."""
    return sightings.selectExpr("batch_id", "id AS ad_id")


def _ad_ids_in_batch(sighting_log: DataFrame, batch_id: Column | int) -> DataFrame:
    return (
        sighting_log.filter(F.col("batch_id") == batch_id)
        .selectExpr("ad_id AS id")
        .distinct()
    )


def seen_in_batch(
    ads: DataFrame, sighting_log: DataFrame, batch_id: Column | int
) -> DataFrame:
    """Return the ads that appear in the given poll."""
    return ads.join(_ad_ids_in_batch(sighting_log, batch_id), "id", "left_semi")


def missing_from_batch(
    ads: DataFrame, sighting_log: DataFrame, batch_id: Column | int
) -> DataFrame:
    """Return the ads that are missing from the given poll but not marked inactive."""
    return ads.filter(is_active_or_unknown()).join(
        _ad_ids_in_batch(sighting_log, batch_id), "id", "left_anti"
    )


def is_active_or_unknown() -> Column:
    """Return a predicate matching ads whose ``active`` flag is true or null."""
    return F.expr("active IS NOT FALSE")


def update_activity(
    ads: DataFrame,
    sighting_log: DataFrame,
    polls: DataFrame,
    incomplete_polls: DataFrame | None = None,
) -> DataFrame:
    """Update each ad by replaying the ``polls`` that determine activity in a single pass.

    Args:
        ads: The result of ``apply_changes``. Polls before an ad's ``replaced_in`` are skipped,
            because the replacement reset its activity state.
        sighting_log: The sightings of ``polls``.
        polls: The polls to apply. They are sent to every task as one array, an element per poll.
        incomplete_polls: Ids of polls that can mark ads active but cannot deactivate missing ads.
    """
    activity_polls = polls.filter(determines_activity()).withColumn(
        "stops_ads", F.lit(True)
    )
    if incomplete_polls is not None:
        flagged = activity_polls.join(
            incomplete_polls.selectExpr("id", "true AS cut_short"), "id", "left"
        )
        activity_polls = flagged.withColumn("stops_ads", F.col("cut_short").isNull())
    timeline = activity_polls.agg(
        F.expr("sort_array(collect_list(struct(id, start_time, stops_ads)))")
    )
    batches_by_ad = sighting_log.groupBy(F.col("ad_id").alias("id")).agg(
        F.collect_set("batch_id").alias("seen_in")
    )

    def apply_poll(state: Column, poll: Column) -> Column:
        def make_state(active: bool, became_inactive: Column) -> Column:
            values = (F.lit(active), became_inactive, poll["id"], F.lit(False))
            return F.struct(
                *(value.alias(name) for value, name in zip(values, _ACTIVITY_COLUMNS))
            )

        can_deactivate = poll["stops_ads"] & ~state["active"].eqNullSafe(False)
        return (
            F.when(poll["id"] < F.col("replaced_in"), state)
            .when(
                F.array_contains("seen_in", poll["id"]),
                make_state(True, state["became_inactive"]),
            )
            .when(can_deactivate, make_state(False, poll["start_time"]))
            .otherwise(state)
        )

    return (
        ads.join(batches_by_ad, "id", "left")
        .withColumn("timeline", timeline.scalar())
        .withColumn(
            "final", F.aggregate("timeline", F.struct(*_ACTIVITY_COLUMNS), apply_poll)
        )
        .select(
            *(
                f"final.{name}" if name in _ACTIVITY_COLUMNS else name
                for name in ads.columns
            )
        )
        .drop("replaced_in")
    )
