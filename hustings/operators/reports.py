"""Dashboard aggregations over the daily facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.config import ReportRules
from hustings.functions.dates import month_start
from hustings.functions.ranges import stable
from hustings.functions.text import text_digest
from hustings.operators.facts import prorate_daily, scale_measures_by_share
from hustings.schemas import CREATIVE, LABELS, MEASURES, SPEND_SUBTOTALS, TOP_CREATIVES

_FUNDER_DAY_KEYS = ("delivery_day", "funding_entity", *LABELS)


def summed_measures() -> list[Column]:
    """Return a sum expression for each of the six measures, aliased to the measure's name."""
    return [F.sum(name).alias(name) for name in MEASURES]


def daily_totals(facts: DataFrame) -> DataFrame:
    """Sum the measures per day and funder. Ads with a null funder form their own group."""
    return facts.groupBy(*_FUNDER_DAY_KEYS).agg(*summed_measures())


def add_creative_key(ads: DataFrame) -> DataFrame:
    """Add ``creative_key``, a hash of an ad's four text columns."""
    return ads.withColumn("creative_key", text_digest(*CREATIVE))


def with_creative_key(ads: DataFrame) -> DataFrame:
    """Replace the four text columns with ``creative_key`` to avoid shuffling or duplicating them."""
    return (ads if "creative_key" in ads.columns else add_creative_key(ads)).drop(
        *CREATIVE
    )


def attach_creatives(
    df: DataFrame, ads: DataFrame, join_key: str = "ad_id"
) -> DataFrame:
    """Add the four text columns from ``ads``, joining on the ad id in the ``join_key`` column."""
    return df.join(ads.select(F.col("id").alias(join_key), *CREATIVE), join_key)


def top_creatives(facts: DataFrame, ads: DataFrame, min_spend: float) -> DataFrame:
    """Sum the measures per day, funder and creative, keeping groups with spend above ``min_spend``.

    ``facts`` must include ``creative_key`` and ``snapshot_url``. The reported URL and page are
    each the group's minimum, so they may come from different ads.
    """
    return to_creative_report_rows(high_spend_creatives(facts, min_spend), ads)


def high_spend_creatives(facts: DataFrame, min_spend: float) -> DataFrame:
    """Return the rows of :func:`top_creatives` with an ``ad_id`` in place of the text columns."""
    # min() on strings forces a sort-based aggregation, so the most selective key goes first.
    totals = facts.groupBy("creative_key", *_FUNDER_DAY_KEYS).agg(
        *summed_measures(),
        *(
            F.min(name).alias(name)
            for name in ("snapshot_url", "page_id", "page_name", "ad_id")
        ),
        F.count("*").alias("instances"),
    )
    return totals.filter(stable("spend_gbp_mid") > min_spend)


def to_creative_report_rows(creative_totals: DataFrame, ads: DataFrame) -> DataFrame:
    """Convert the output of :func:`high_spend_creatives` to the creatives table's schema."""
    return attach_creatives(creative_totals, ads).select(*TOP_CREATIVES.columns)


def region_totals(
    spans: DataFrame, regions: DataFrame, rates: DataFrame, rules: ReportRules
) -> DataFrame:
    """Sum the measures per day, funder and region. Ads without regions get a null region."""
    shares = regions.groupBy("ad_id", "region").agg(F.sum("percentage").alias("share"))
    facts = prorate_daily(spans.join(shares, "ad_id", "left"), rates, rules)
    return (
        scale_measures_by_share(facts, F.coalesce("share", F.lit(1.0)))
        .groupBy(*_FUNDER_DAY_KEYS, "region")
        .agg(*summed_measures(), F.count("*").alias("ad_count"))
    )


def spend_subtotals(facts: DataFrame) -> DataFrame:
    """Build a cube of the measures and exact ad and funder counts over month, party and stance.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for party and 1 for stance.
    Each ad has one funder and each funder one party and stance, so only the month rollup needs a
    distinct count; the rest of the cube is summed from per-funder rows.
    """
    funder_keys = ["funding_entity", *LABELS]
    per_funder = (
        facts.withColumn("month_start", month_start("delivery_day"))
        .groupingSets(
            [[*funder_keys, "month_start"], funder_keys], *funder_keys, "month_start"
        )
        .agg(*summed_measures(), F.count_distinct("ad_id").alias("ad_count"))
    )
    party, stance = LABELS
    label_sets = ([party, stance], [party], [stance], [])
    level = F.expr(
        "CAST(grouping_id() + IF(month_start IS NULL, 4, 0) AS INT) AS level"
    )
    return (
        per_funder.groupingSets(
            [["month_start", *labels] for labels in label_sets], "month_start", *LABELS
        )
        .agg(
            level,
            *summed_measures(),
            F.sum("ad_count").alias("ad_count"),
            F.count("funding_entity").alias("funder_count"),
        )
        .select(*SPEND_SUBTOTALS.columns)
    )
