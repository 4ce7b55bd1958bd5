"""Change detection for incremental updates of the daily facts.

Processing only newly captured ads is not enough. An active ad's prorated daily amounts shrink
with each day it runs, a funder may cross the threshold, and labels, rates and the calendar can
all change. An update therefore compares the spans and rates that the facts were built from with
the current ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.config import NEVER_REFRESHED, ReportRules
from hustings.functions.ranges import bounded_sum
from hustings.operators.delivery import last_calendar_day, with_delivery
from hustings.operators.funders import large_funders
from hustings.operators.relational import skew_safe_join, union_by_name
from hustings.schemas import FACT_RATES, FACT_SPANS, Table

_FUNDER_JOIN_CONDITION = "funding_entity <=> funder"


def refresh_watermark(facts: DataFrame) -> DataFrame:
    """Return a single row with ``last_refresh``, the latest load time of any fact."""
    watermark = F.coalesce(F.max("added_date_time"), F.lit(NEVER_REFRESHED))
    return facts.agg(watermark.alias("last_refresh"))


def _changed_keys(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return inserted, deleted and updated keys with their ``before`` and ``after`` rows."""
    row = F.struct(*table.columns)
    return (
        before.select(*table.key, row.alias("before"))
        .join(after.select(*table.key, row.alias("after")), list(table.key), "full")
        .filter("before IS DISTINCT FROM after")
    )


def ads_with_changed_spans(old_spans: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return ``ad_id`` and ``moves_totals`` for ads whose span was inserted, deleted or updated.

    ``moves_totals`` is false if a poll saw the ad unchanged: its facts only get a new ``batch_id``.
    """
    before, after = (F.col(side).dropFields("batch_id") for side in ("before", "after"))
    affects_totals = (~before.eqNullSafe(after)).alias("moves_totals")
    return _changed_keys(FACT_SPANS, old_spans, new_spans).select(
        "ad_id", affects_totals
    )


def affected_ads(
    old_spans: DataFrame,
    new_spans: DataFrame,
    old_rates: DataFrame,
    new_rates: DataFrame,
    base_currency: str,
) -> DataFrame:
    """Return :func:`ads_with_changed_spans` plus ads whose span covers a day with a changed rate."""
    revised_days = (
        _changed_keys(FACT_RATES, old_rates, new_rates)
        .filter(F.col("currency") != base_currency)
        .groupBy("currency")
        .agg(F.collect_list("rate_date").alias("revised"))
    )
    repriced = skew_safe_join(new_spans, revised_days, "currency", how="inner").filter(
        "exists(revised, day -> day BETWEEN first_day AND last_day)"
    )
    affected = ads_with_changed_spans(old_spans, new_spans).union(
        repriced.select("ad_id", F.lit(True))
    )
    return affected.groupBy("ad_id").agg(
        F.bool_or("moves_totals").alias("moves_totals")
    )


def funder_summary(ads: DataFrame) -> DataFrame:
    """Aggregate ads to one row per funder, which yields the same large funders and calendar."""
    return ads.groupBy("funding_entity").agg(
        bounded_sum("spend_upper").alias("spend_upper"),
        F.min("delivery_start_time").alias("delivery_start_time"),
        F.max("delivery_stop_time").alias("delivery_stop_time"),
    )


def ads_to_restate(
    ads: DataFrame,
    changed_ids: DataFrame,
    before: DataFrame,
    after: DataFrame,
    rules: ReportRules,
) -> DataFrame:
    """Return the ``id`` of each ad that changed or whose facts are indirectly affected.

    The ``before`` and ``after`` funder summaries identify the indirectly affected ads: those whose
    funder crossed the threshold, and those that reach the calendar's end date if it has changed.
    """
    large_funder_dfs = (
        large_funders(summary, rules.funder_threshold) for summary in (before, after)
    )
    crossed_funders = (
        union_by_name(*large_funder_dfs)
        .groupBy("funding_entity")
        .count()
        .filter("count = 1")
    )
    old_end, new_end = (
        last_calendar_day(summary, rules) for summary in (before, after)
    )
    cutoff_changed = (old_end != new_end) & (
        F.col("delivery_end") > F.least(old_end, new_end)
    )
    flagged = ads.join(changed_ids.withColumn("changed", F.lit(True)), "id", "left")
    flagged = skew_safe_join(
        flagged, crossed_funders.withColumn("crossed", F.lit(True)), "funding_entity"
    )
    needs_restatement = F.col("changed") | F.col("crossed") | cutoff_changed
    return with_delivery(flagged, rules.as_of).filter(needs_restatement).select("id")


def invalidate_facts(facts: DataFrame, affected_ids: DataFrame) -> DataFrame:
    """Drop the facts of the ads in ``affected_ids`` and return those that remain valid."""
    return facts.join(affected_ids, "ad_id", "left_anti")


def explode_months(spans: DataFrame) -> DataFrame:
    """Each span once per month that it touches, with the month's first as its ``delivery_day``."""
    months = "sequence(trunc(first_day, 'month'), last_day, INTERVAL 1 MONTH)"
    return spans.withColumn("delivery_day", F.explode(F.expr(months)))


def funder_periods(spans: DataFrame) -> DataFrame:
    """Return the earliest ``first_day`` and latest ``last_day`` per ``funder``, including null."""
    return spans.groupBy(F.col("funding_entity").alias("funder")).agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )


def clip_to_periods(spans: DataFrame, periods: DataFrame) -> DataFrame:
    """Clip each span to its funder's period, dropping spans that do not overlap it."""
    bounds = periods.selectExpr("funder", "first_day AS opens", "last_day AS ends")
    overlap = {
        "first_day": F.greatest("first_day", "opens"),
        "last_day": F.least("last_day", "ends"),
    }
    return (
        spans.join(bounds, F.expr(_FUNDER_JOIN_CONDITION))
        .withColumns(overlap)
        .filter("first_day <= last_day")
    )


def exclude_periods(totals: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the daily rows that fall outside their funder's periods."""
    in_period = (
        f"{_FUNDER_JOIN_CONDITION} AND delivery_day BETWEEN first_day AND last_day"
    )
    return totals.join(periods, F.expr(in_period), "left_anti")
