"""Compare spend on other platforms with spend in the tracked archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.analytics.funders import top_funder_by_ad_count, funder_spellings
from hustings.config import ReportRules
from hustings.functions.dates import inclusive_days
from hustings.functions.ranges import prorate, sum_or_zero, to_base_currency
from hustings.functions.text import name_key
from hustings.operators.delivery import after_cutoff, expand_days
from hustings.operators.funders import attach_affiliations, resolve_affiliations
from hustings.operators.rates import attach_fx
from hustings.operators.relational import skew_safe_join
from hustings.schemas import LABELS
from hustings.sources.other_archives import LAYOUTS

TRACKED_PLATFORM = "archive"


def match_advertisers_to_funders(records: DataFrame, ads: DataFrame) -> DataFrame:
    """Map each distinct ``advertiser`` to its ``funding_entity`` in the tracked archive.

    Prefers an exact name match, then falls back to the most frequent spelling with the same name
    key. Unmatched advertisers keep their own name.
    """
    spellings = funder_spellings(ads)
    exact_lookup = spellings.selectExpr(
        "funding_entity AS advertiser", "funding_entity AS exact"
    )
    name_key_lookup = spellings.groupBy("name_key").agg(
        top_funder_by_ad_count().alias("similar")
    )
    advertisers = (
        records.select("advertiser").distinct().join(exact_lookup, "advertiser", "left")
    )
    with_name_key = advertisers.withColumn("name_key", name_key("advertiser"))
    return skew_safe_join(with_name_key, name_key_lookup, "name_key").selectExpr(
        "advertiser", "coalesce(exact, similar, advertiser) AS funding_entity"
    )


def merge_other_archives(
    facts: DataFrame,
    records: DataFrame,
    ads: DataFrame,
    rates: DataFrame,
    labels: DataFrame,
    rules: ReportRules,
) -> DataFrame:
    """Return each funder's daily GBP spend per platform and in total, along with its labels.

    ``records`` holds the current records from other platforms, each prorated evenly over its days.
    No spend threshold applies to them, but foreign-currency days without an exchange rate are
    excluded, as they are in ``facts``.
    """
    spans = records.withColumn("days_running", inclusive_days("first_day", "last_day"))
    spans = skew_safe_join(
        after_cutoff(spans, rules.cutoff),
        match_advertisers_to_funders(records, ads),
        "advertiser",
    )
    daily_records = attach_fx(expand_days(spans), rates, rules.base_currency)
    daily_spend = prorate(
        to_base_currency(F.col("spend"), F.col("gbp_value")), F.col("days_running")
    )
    group_cols = ("delivery_day", "funding_entity")
    other_spend = daily_records.select(
        *group_cols, "platform", daily_spend.alias("spend")
    )
    tracked_spend = facts.select(*group_cols, F.lit(TRACKED_PLATFORM), "spend_gbp_mid")
    platform_sums = {
        f"{name}_spend": sum_or_zero(F.when(F.col("platform") == name, F.col("spend")))
        for name in (TRACKED_PLATFORM, *LAYOUTS)
    }
    aggregations = (expr.alias(name) for name, expr in platform_sums.items())
    totals = other_spend.union(tracked_spend).groupBy(*group_cols).agg(*aggregations)
    return attach_affiliations(totals, resolve_affiliations(labels)).selectExpr(
        *group_cols,
        *LABELS,
        *platform_sums,
        f"{' + '.join(platform_sums)} AS total_spend",
    )
