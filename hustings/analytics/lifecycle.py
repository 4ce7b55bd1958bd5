"""Ad lifecycle analytics across polls: churn, activity, spend growth and survival.

The sighting log is aggregated to one row per ad and poll before any window function is applied,
so each ad's window partition has at most one row per poll, however often the ad was seen.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.dates import date_range, to_day
from hustings.functions.ranges import best_estimate
from hustings.operators.activity import number_polls
from hustings.operators.changes import arrival_block
from hustings.operators.delivery import with_delivery
from hustings.operators.funders import attach_affiliations, resolve_affiliations
from hustings.operators.relational import with_lag_columns
from hustings.schemas import Table
from hustings.sources.archive import ARRIVAL_ORDER

DAILY_AD_SKETCHES = Table(
    "daily_ad_sketches",
    {
        "poll_day": "date",
        "affiliation_party": "string",
        "sightings": "bigint",
        "ads": "binary",
    },
    key=("poll_day", "affiliation_party"),
)

# HyperLogLog (HLL) sketches with 2^14 registers use 8 kB and have a standard error below 1%.
SKETCH_BITS = 14


def _sightings_per_poll(sighting_log: DataFrame) -> DataFrame:
    return sighting_log.groupBy("ad_id", "batch_id").agg(
        F.count("*").alias("sightings")
    )


def poll_churn(sighting_log: DataFrame, polls: DataFrame) -> DataFrame:
    """Count total and new ads per poll.

    Retained and churned ads are also counted for polls that determine whether an ad is active.
    """
    polls = number_polls(polls).drop("start_time")
    ad_window = Window.partitionBy("ad_id").orderBy("batch_id")
    last_seen_poll = F.max("poll_no").over(
        ad_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = (
        _sightings_per_poll(sighting_log)
        .join(polls, "batch_id")
        .withColumn("is_first", F.row_number().over(ad_window) == 1)
        .withColumn("continues", last_seen_poll == F.col("poll_no") - 1)
        .groupBy("batch_id")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.count("*").alias("ads_seen"),
            F.count_if("is_first").alias("first_seen"),
            F.count_if("continues").alias("kept"),
        )
    )
    has_previous_poll = F.col("poll_no") > 1
    previous_ad_count = F.lag("ads_seen").over(Window.orderBy("poll_no"))
    return (
        polls.join(counts, "batch_id", "left")
        .fillna(0, ["sightings", "ads_seen", "first_seen", "kept"])
        .withColumn("continuing", F.when(has_previous_poll, F.col("kept")))
        .withColumn("vanished", previous_ad_count - F.col("continuing"))
        .drop("poll_no", "kept")
    )


def ad_activity_spells(
    sighting_log: DataFrame, polls: DataFrame, ads: DataFrame
) -> DataFrame:
    """Sessionize each ad's sightings into spells of consecutive polls, with start and end times.

    Only polls that determine whether an ad is active are considered.
    """
    max_logged_batch_id = sighting_log.agg(F.max("batch_id")).scalar()
    status_polls = (
        number_polls(polls)
        .filter(
            F.col("poll_no").isNotNull() & (F.col("batch_id") <= max_logged_batch_id)
        )
        .withColumn("missed_at", F.lead("start_time").over(Window.orderBy("poll_no")))
    )
    ad_window = Window.partitionBy("ad_id").orderBy("poll_no")
    spells = (
        _sightings_per_poll(sighting_log)
        .join(status_polls, "batch_id")
        .withColumn("returns", F.col("poll_no") - F.lag("poll_no").over(ad_window) > 1)
        .withColumn("spell_no", (F.count_if("returns").over(ad_window) + 1).cast("int"))
        .groupBy("ad_id", "spell_no")
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            F.count("*").alias("poll_count"),
            F.sum("sightings").alias("sightings"),
            F.min_by("start_time", "poll_no").alias("started_at"),
            F.max_by("missed_at", "poll_no").alias("ended_at"),
        )
    )
    ad_id, spell_no, *detail_cols = spells.columns
    funders = ads.selectExpr("id AS ad_id", "funding_entity")
    return spells.join(funders, ad_id, "left").select(
        ad_id, spell_no, "funding_entity", *detail_cols
    )


def observed_spend_growth(ads: DataFrame, sightings: DataFrame) -> DataFrame:
    """Sum increases and decreases in declared spend by poll, funder and currency.

    Each change is measured against the ad's previous observation.
    """

    def with_spend_estimate(observations: DataFrame) -> DataFrame:
        return observations.withColumn("level", best_estimate("spend")).filter(
            "level IS NOT NULL"
        )

    with_previous_spend = with_lag_columns(
        with_spend_estimate(sightings),
        key="id",
        order=ARRIVAL_ORDER,
        block=arrival_block(),
        values=["level"],
        seeds=with_spend_estimate(ads),
    )
    return (
        with_previous_spend.withColumn(
            "step", F.expr("level - coalesce(previous_level, 0)")
        )
        .filter("step != 0")
        .groupBy("batch_id", "funding_entity", "currency")
        .agg(
            F.count_distinct("id").alias("ads_moved"),
            F.expr("sum(greatest(step, 0)) AS spend_added"),
            F.expr("sum(greatest(-step, 0)) AS spend_withdrawn"),
        )
    )


def ad_survival_curve(ads: DataFrame, labels: DataFrame, as_of: date) -> DataFrame:
    """Compute each party's Kaplan-Meier probability that an ad runs longer than ``days_running``."""
    delivered_ads = with_delivery(ads, as_of).filter("days_running >= 1")
    duration_counts = (
        attach_affiliations(delivered_ads, resolve_affiliations(labels))
        .groupBy("affiliation_party", "days_running")
        .agg(
            F.count("*").alias("ads"),
            F.count_if("currently_running").alias("still_running"),
        )
    )
    party_window = Window.partitionBy("affiliation_party")
    survival_rate = F.expr("(at_risk - stopped) / at_risk")
    return duration_counts.select(
        "affiliation_party",
        "days_running",
        F.sum("ads")
        .over(party_window.orderBy(F.desc("days_running")))
        .alias("at_risk"),
        F.expr("ads - still_running AS stopped"),
        "still_running",
    ).withColumn(
        "survival", F.product(survival_rate).over(party_window.orderBy("days_running"))
    )


def daily_ad_sketches(
    sighting_log: DataFrame, polls: DataFrame, ads: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count sightings and build a mergeable HLL sketch of ad ids per poll day and party."""
    poll_days = polls.select(
        F.col("id").alias("batch_id"), to_day("start_time").alias("poll_day")
    )
    funders = ads.selectExpr("id AS ad_id", "funding_entity")
    return (
        _sightings_per_poll(sighting_log)
        .join(poll_days, "batch_id")
        .join(
            attach_affiliations(funders, resolve_affiliations(labels)), "ad_id", "left"
        )
        .groupBy(*DAILY_AD_SKETCHES.key)
        .agg(
            F.sum("sightings").alias("sightings"),
            F.hll_sketch_agg("ad_id", SKETCH_BITS).alias("ads"),
        )
    )


def distinct_ads_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each party's distinct ``ad_count`` in a date range by merging the daily sketches."""
    in_range = sketches.filter(F.col("poll_day").between(start_date, end_date))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("ads"))
    return in_range.groupBy("affiliation_party").agg(estimate.alias("ad_count"))


def trailing_distinct_ads(sketches: DataFrame) -> DataFrame:
    """Estimate each party's distinct ads per poll day and over the trailing seven-day window."""
    window_end_days = date_range(F.col("poll_day"), F.date_add("poll_day", 6))
    is_same_day = F.col("day") == F.col("poll_day")
    return (
        sketches.withColumn("day", F.explode(window_end_days))
        .groupBy("day", "affiliation_party")
        .agg(
            F.max(F.when(is_same_day, F.col("sightings"))).alias("sightings"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("ads"))).alias("ads_day"),
            F.hll_sketch_estimate(F.hll_union_agg("ads")).alias("ads_7d"),
        )
        .filter("sightings IS NOT NULL")
        .withColumnRenamed("day", "poll_day")
    )
