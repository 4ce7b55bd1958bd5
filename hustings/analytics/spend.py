"""Spend analytics over the daily facts: trends, shares, rankings and outliers.

Facts are always aggregated first, so window functions only run over one row per day or week.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.dates import date_range, month_start, week_start
from hustings.functions.ranges import stable, sum_or_zero
from hustings.operators.relational import skew_safe_join, top_n_per_group
from hustings.sources.scratch import materialize

WEEK_DAYS = 7

# Accuracy for percentile_approx: the rank error is at most the value count divided by this.
QUANTILE_ACCURACY = 2_000


def party_daily_trend(facts: DataFrame) -> DataFrame:
    """Return each party's spend for every day of the period, with 7-day and running totals.

    Daily totals are collected into one row per party, so the unpartitioned window that finds the
    overall date range stays small.
    """
    daily_totals = facts.groupBy("affiliation_party", "delivery_day").agg(
        F.struct(
            F.count("*").alias("ads"), F.sum("spend_gbp_mid").alias("spend")
        ).alias("totals")
    )
    parties = daily_totals.groupBy("affiliation_party").agg(
        F.map_from_entries(F.collect_list(F.struct("delivery_day", "totals"))).alias(
            "by_day"
        ),
        F.min("delivery_day").alias("first_day"),
        F.max("delivery_day").alias("last_day"),
    )
    date_spine = date_range(
        F.expr("min(first_day) OVER ()"), F.expr("max(last_day) OVER ()")
    )
    party_window = Window.partitionBy("affiliation_party").orderBy("delivery_day")
    return (
        parties.withColumn("period", date_spine)
        .withColumn("delivery_day", F.explode("period"))
        .selectExpr(
            "affiliation_party",
            "delivery_day",
            "coalesce(by_day[delivery_day].ads, 0) AS ad_count",
            "coalesce(by_day[delivery_day].spend, 0) AS spend",
        )
        .withColumn(
            "spend_7d", F.sum("spend").over(party_window.rowsBetween(1 - WEEK_DAYS, 0))
        )
        .withColumn("spend_to_date", F.sum("spend").over(party_window))
    )


def stance_share_of_voice(facts: DataFrame) -> DataFrame:
    """Return weekly spend and impression shares by stance; unlabelled ads form their own group."""
    grouped = facts.groupBy(
        week_start("delivery_day").alias("week_start"), "affiliation_brexit"
    )
    weekly_totals = grouped.agg(
        F.count_distinct("funding_entity").alias("funder_count"),
        sum_or_zero("spend_gbp_mid").alias("spend"),
        sum_or_zero("impressions_mid").alias("impressions"),
    )
    week_window = Window.partitionBy("week_start")
    return weekly_totals.withColumns(
        {
            "spend_share": F.try_divide("spend", F.sum("spend").over(week_window)),
            "impression_share": F.try_divide(
                "impressions", F.sum("impressions").over(week_window)
            ),
        }
    )


def weekly_funder_ranking(facts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's top named funders by spend, with their rank in the previous week.

    The previous rank may be far outside the top N. It is computed by counting the funders ranked
    at least as high, which avoids sorting all of a week's funders in a single task.
    """
    weekly_spend = materialize(
        facts.filter("funding_entity IS NOT NULL")
        .withColumn("week_start", week_start("delivery_day"))
        .groupBy("week_start", "funding_entity", "affiliation_party")
        .agg(sum_or_zero("spend_gbp_mid").alias("spend"))
        .withColumn(
            "standing", F.struct((-stable("spend")).alias("order"), "funding_entity")
        ),
        "weekly",
    )
    top_funders = top_n_per_group(
        weekly_spend, ["week_start"], ["standing"], top_n, "spend_rank"
    )
    join_keys = ["week_start", "funding_entity"]
    prev_week = weekly_spend.withColumn(
        "week_start", F.date_add("week_start", WEEK_DAYS)
    )
    prev_scores = prev_week.join(top_funders, join_keys, "left_semi").select(
        *join_keys, "standing"
    )
    prev_ranks = (
        skew_safe_join(
            prev_week.selectExpr("week_start", "standing AS rival"),
            prev_scores,
            "week_start",
        )
        .filter("rival <= standing")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("previous_rank"))
    )
    return top_funders.join(prev_ranks, join_keys, "left").selectExpr(
        *join_keys,
        "affiliation_party",
        "spend",
        "CAST(spend_rank AS BIGINT)",
        "previous_rank",
    )


def cost_per_thousand(facts: DataFrame) -> DataFrame:
    """Return low, mid and high estimates of each funder's cost per thousand impressions (CPM)."""
    ratio_columns = {
        "cost_low": ("spend_gbp_lower", "impressions_upper"),
        "cost_mid": ("spend_gbp_mid", "impressions_mid"),
        "cost_high": ("spend_gbp_upper", "impressions_lower"),
    }
    cpm_exprs = (
        F.try_divide(1000 * F.sum(spend_col), F.sum(impressions_col)).alias(name)
        for name, (spend_col, impressions_col) in ratio_columns.items()
    )
    return (
        facts.filter("spend_gbp_mid IS NOT NULL AND impressions_mid IS NOT NULL")
        .groupBy("funding_entity", "affiliation_party")
        .agg(F.count_distinct("ad_id").alias("ad_count"), *cpm_exprs)
    )


def funder_daily_spend(facts: DataFrame) -> DataFrame:
    """Aggregate ``spend`` by named funder and day. Days without facts are omitted."""
    named_funder_facts = facts.filter("funding_entity IS NOT NULL")
    grouped = named_funder_facts.groupBy(
        "funding_entity", "delivery_day", "affiliation_party"
    )
    return grouped.agg(sum_or_zero("spend_gbp_mid").alias("spend"))


def spend_spikes(
    facts: DataFrame, cutoff: date, min_spend: float = 100.0, factor: float = 3.0
) -> DataFrame:
    """Return the days on which a funder spent over ``factor`` times its prior 7-day average.

    The first week after the cutoff is excluded because its baseline would be incomplete.
    """
    funder_window = Window.partitionBy("funding_entity").orderBy(
        F.unix_date("delivery_day")
    )
    prev_week_spend = F.sum("spend").over(funder_window.rangeBetween(-WEEK_DAYS, -1))
    return (
        funder_daily_spend(facts)
        .withColumn("baseline", F.coalesce(prev_week_spend, F.lit(0)) / WEEK_DAYS)
        .filter(F.datediff("delivery_day", F.lit(cutoff)) > WEEK_DAYS)
        .filter(
            stable("spend")
            > F.greatest(F.lit(min_spend), stable(F.col("baseline") * factor))
        )
        .withColumn("ratio", F.try_divide("spend", "baseline"))
    )


def daily_spend_quantiles(facts: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 of daily spend per ad, by month and party."""
    quantiles = F.percentile_approx(
        "spend_gbp_mid", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        facts.filter("spend_gbp_mid IS NOT NULL")
        .groupBy(month_start("delivery_day").alias("month_start"), "affiliation_party")
        .agg(F.count("*").alias("ad_days"), quantiles.alias("quantiles"))
        .selectExpr(
            "*", "quantiles[0] AS p50", "quantiles[1] AS p90", "quantiles[2] AS p99"
        )
        .drop("quantiles")
    )
