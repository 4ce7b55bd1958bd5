"""Reconcile spend excluded from the reports and measure restatements caused by input changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.config import ReportRules
from hustings.functions.dates import inclusive_days
from hustings.functions.ranges import best_estimate, prorate, sum_or_zero
from hustings.operators.delivery import expand_days, last_calendar_day, with_delivery
from hustings.operators.facts import reported_spans, prorate_daily
from hustings.operators.funders import large_funders, resolve_affiliations
from hustings.operators.rates import filter_valid_rates, with_last_known_rate
from hustings.operators.relational import skew_safe_join

# A fact counts as restated if its spend changed by more than this tolerance.
RESTATEMENT_TOLERANCE = 1e-6


def spend_reconciliation(
    ads: DataFrame, rates: DataFrame, rules: ReportRules
) -> DataFrame:
    """Break down all declared spend by currency and ``outcome`` (reported or an exclusion reason).

    Amounts stay in their original currency. Day counts are computed from each ad's delivery start
    and end dates instead of exploding to one row per day.
    """
    large_flags = large_funders(ads, rules.funder_threshold).selectExpr(
        "funding_entity", "true AS large"
    )
    has_funder = F.col("funding_entity").isNotNull()
    is_base_currency = F.col("currency") == rules.base_currency
    rate_dates = (
        filter_valid_rates(rates)
        .filter(~is_base_currency & (F.col("rate_date") > rules.cutoff))
        .groupBy("currency")
        .agg(F.collect_list("rate_date").alias("quoted"))
    )
    ads = with_delivery(ads, rules.as_of).withColumn(
        "calendar_end", last_calendar_day(ads, rules)
    )
    ads = skew_safe_join(
        skew_safe_join(ads, large_flags, "funding_entity"), rate_dates, "currency"
    )
    exclusion_reason = (
        F.when(F.expr("(days_running >= 1) IS NOT TRUE"), "no_window")
        .when(F.col("currency").isNull(), "no_currency")
        .when(has_funder & F.col("large").isNull(), "small_funder")
        .when(~has_funder & ~is_base_currency, "unnamed_foreign")
    )
    cutoff, zero = F.lit(rules.cutoff), F.lit(0)
    first_day = F.greatest("delivery_start", F.date_add(cutoff, 1))
    last_day = F.least("delivery_end", "calendar_end")
    covered_days = F.greatest(inclusive_days(first_day, last_day), zero)
    days_with_rate = F.array_size(
        F.filter("quoted", lambda day: day.between(first_day, last_day))
    )
    days_to_cutoff = inclusive_days("delivery_start", F.least("delivery_end", cutoff))
    breakdown = {
        "amount": best_estimate("spend"),
        "excluded_as": exclusion_reason,
        "early": F.greatest(days_to_cutoff, zero),
        "covered": covered_days,
        "priced": F.when(is_base_currency, covered_days).otherwise(
            F.coalesce(days_with_rate, zero)
        ),
    }
    outcome_shares_sql = """
        explode(IF(excluded_as IS NOT NULL, map(excluded_as, 1D), map(
            'before_cutoff', early / days_running,
            'past_calendar', (days_running - early - covered) / days_running,
            'no_rate', (covered - priced) / days_running,
            'reported', priced / days_running
        ))) AS (outcome, share)
    """
    return (
        ads.withColumns(breakdown)
        .selectExpr("currency", "amount", outcome_shares_sql)
        .filter("share > 0")
        .groupBy("currency", "outcome")
        .agg(
            F.count("*").alias("ad_count"),
            sum_or_zero(F.expr("amount * share")).alias("spend"),
        )
    )


def missing_rate_days(
    ads: DataFrame, rates: DataFrame, rules: ReportRules
) -> DataFrame:
    """List currencies and days with no exchange rate, and the excluded ads, spend and impressions."""
    foreign_spans = reported_spans(ads, None, rules).filter(
        F.col("currency") != rules.base_currency
    )
    prorated_sums = (
        F.sum(prorate(best_estimate(metric), F.col("days_running"))).alias(
            f"{metric}_mid"
        )
        for metric in ("spend", "impressions")
    )
    grouped = expand_days(foreign_spans).groupBy("currency", "delivery_day")
    return (
        with_last_known_rate(
            grouped.agg(F.count("*").alias("ad_count"), *prorated_sums), rates
        )
        .filter("rate_date IS DISTINCT FROM delivery_day")
        .withColumnRenamed("rate_date", "last_rate_date")
        .drop("gbp_value")
    )


def label_changes(
    old_labels: DataFrame, new_labels: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return funders whose party or stance differs between two label sets, with their spend."""

    def resolve_with_prefix(labels: DataFrame, prefix: str) -> DataFrame:
        columns = ("funding_entity", f"{prefix}_party", f"{prefix}_stance")
        return resolve_affiliations(labels).toDF(*columns)

    funder_spend = facts.groupBy("funding_entity").agg(
        F.sum("spend_gbp_mid").alias("spend")
    )
    return (
        resolve_with_prefix(old_labels, "old")
        .join(resolve_with_prefix(new_labels, "new"), "funding_entity", "full")
        .filter(
            "old_party IS DISTINCT FROM new_party OR old_stance IS DISTINCT FROM new_stance"
        )
        .join(funder_spend, "funding_entity", "left")
        .selectExpr(
            "funding_entity",
            "old_party",
            "new_party",
            "old_stance",
            "new_stance",
            "coalesce(spend, 0) AS spend_gbp_mid",
        )
    )


def report_restatement(
    previous_spans: DataFrame,
    spans: DataFrame,
    rates: DataFrame,
    rules: ReportRules,
    until: date,
) -> DataFrame:
    """Compare previously reported and current spend by day and party, up to ``until``.

    Also counts added, removed and restated ads. Spans are repartitioned by ad before being exploded
    into days, so the daily facts can be compared without a shuffle.
    """
    span_cols = (
        "ad_id",
        "affiliation_party",
        "currency",
        "days_running",
        "first_day",
        "last_day",
    )
    metric_cols = (
        "spend_lower",
        "spend_upper",
        "impressions_lower",
        "impressions_upper",
    )
    combined_spans = (
        previous_spans.selectExpr(*span_cols, *metric_cols, "true AS earlier")
        .union(spans.selectExpr(*span_cols, *metric_cols, "false AS earlier"))
        .withColumn("last_day", F.least("last_day", F.lit(until)))
        .filter("first_day <= last_day")
        .repartition("ad_id")
    )
    comparison = (
        prorate_daily(combined_spans, rates, rules)
        .groupBy("ad_id", "delivery_day", "affiliation_party")
        .agg(
            F.expr("sum(coalesce(spend_gbp_mid, 0)) FILTER (WHERE earlier) AS before"),
            F.expr(
                "sum(coalesce(spend_gbp_mid, 0)) FILTER (WHERE NOT earlier) AS after"
            ),
        )
    )
    return comparison.groupBy("delivery_day", "affiliation_party").agg(
        sum_or_zero("before").alias("spend_before"),
        sum_or_zero("after").alias("spend_after"),
        F.count_if(F.isnull("before")).alias("ads_added"),
        F.count_if(F.isnull("after")).alias("ads_removed"),
        F.count_if(F.expr("abs(after - before)") > RESTATEMENT_TOLERANCE).alias(
            "ads_restated"
        ),
    )
