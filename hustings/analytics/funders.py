"""Funder analytics: large funders, name variants, campaigns and undisclosed ads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.ranges import bounded_sum
from hustings.functions.text import name_key
from hustings.operators.delivery import running_counts, with_delivery
from hustings.operators.funders import (
    attach_affiliations,
    has_label,
    resolve_affiliations,
)
from hustings.operators.relational import first_per_key, skew_safe_join
from hustings.operators.reports import with_creative_key
from hustings.operators.similar_names import similar_names
from hustings.schemas import LABELS
from hustings.sources.scratch import materialize


def top_funder_by_ad_count() -> Column:
    """Aggregate to the non-null funder with the highest ``ad_count``, breaking ties by name."""
    return F.expr(
        "min_by(funding_entity, struct(-ad_count, funding_entity))"
        " FILTER (WHERE funding_entity IS NOT NULL)"
    )


def large_funder_profiles(
    ads: DataFrame, labels: DataFrame, threshold: int
) -> DataFrame:
    """Summarize spend, activity and label status for each funder above the spend threshold."""
    profiles = (
        with_creative_key(ads.filter("funding_entity IS NOT NULL"))
        .groupBy("funding_entity")
        .agg(
            bounded_sum("spend_upper").alias("spend"),
            F.count("*").alias("ad_count"),
            F.count_if("active").alias("active_ads"),
            F.count_distinct("page_id").alias("page_count"),
            F.count_distinct("creative_key").alias("creative_count"),
            F.min("delivery_start_time").alias("first_start"),
            F.max("delivery_start_time").alias("last_start"),
        )
        .filter(F.col("spend") > threshold)
    )
    with_labels = profiles.join(resolve_affiliations(labels), "funding_entity", "left")
    return with_labels.withColumn("labelled", has_label()).drop(*LABELS)


def funder_spellings(ads: DataFrame) -> DataFrame:
    """Return the ad count and spend for each funder name with a non-empty ``name_key``.

    The result is materialized so that each key is computed only once.
    """
    spellings = (
        ads.filter("funding_entity IS NOT NULL")
        .groupBy("funding_entity")
        .agg(F.count("*").alias("ad_count"), bounded_sum("spend_upper").alias("spend"))
        .fillna({"spend": 0})
        .withColumn("name_key", name_key("funding_entity"))
    )
    return materialize(spellings, "spellings").filter("name_key != ''")


def funder_name_variants(ads: DataFrame, threshold: int) -> DataFrame:
    """List the variants of each funder name that has multiple spellings.

    ``hidden_large`` flags funders that go unreported because no single variant exceeds the spend
    threshold, even though their combined spend does.
    """
    spellings = funder_spellings(ads)
    name_groups = spellings.groupBy("name_key").agg(
        F.count("*").alias("spellings"),
        top_funder_by_ad_count().alias("main_name"),
        bounded_sum("spend").alias("group_spend"),
        ((bounded_sum("spend") > threshold) & (F.max("spend") <= threshold)).alias(
            "hidden_large"
        ),
    )
    variants = skew_safe_join(
        spellings, name_groups.filter("spellings > 1"), "name_key", how="inner"
    )
    metric_cols = ("ad_count", "spend", "group_spend", "hidden_large")
    return variants.select("funding_entity", "name_key", "main_name", *metric_cols)


def suggest_labels_by_name(ads: DataFrame, labels: DataFrame) -> DataFrame:
    """Match unlabelled funders to the nearest labelled name within edit distance 2, ignoring case."""
    labelled = resolve_affiliations(labels.filter(has_label()))
    unlabelled = (
        ads.select("funding_entity")
        .dropna()
        .distinct()
        .join(labelled, "funding_entity", "left_anti")
        .withColumn("name", F.lower("funding_entity"))
    )
    lookup = labelled.selectExpr(
        "lower(funding_entity) AS match", "funding_entity AS matched_name", *LABELS
    )
    lookup = first_per_key(lookup, ["match"], ["matched_name"])
    pairs = similar_names(
        unlabelled.select("name").distinct(), lookup.selectExpr("match AS name")
    )
    best_matches = first_per_key(
        skew_safe_join(pairs, lookup, "match"), ["name"], ["distance", "matched_name"]
    )
    return unlabelled.join(best_matches, "name").select(
        "funding_entity", "matched_name", "distance", *LABELS
    )


def attribute_undisclosed_ads(ads: DataFrame, labels: DataFrame) -> DataFrame:
    """Attribute each ad with no disclosed funder to its page's most frequent funder."""
    top_page_funders = (
        ads.filter("funding_entity IS NOT NULL")
        .groupBy("page_id", "funding_entity")
        .agg(F.count("*").alias("ad_count"))
        .groupBy("page_id")
        .agg(
            top_funder_by_ad_count().alias("funding_entity"),
            F.max("ad_count").alias("funder_ads"),
            F.sum("ad_count").alias("named_ads"),
        )
    )
    undisclosed = ads.filter("funding_entity IS NULL").select("id", "page_id")
    page_attributions = attach_affiliations(
        top_page_funders, resolve_affiliations(labels)
    )
    return skew_safe_join(undisclosed, page_attributions, "page_id").selectExpr(
        "id AS ad_id",
        "page_id",
        "funding_entity AS likely_funder",
        "affiliation_party",
        "coalesce(funder_ads, 0) AS funder_ads",
        "coalesce(named_ads, 0) AS named_ads",
    )


def funder_campaign_bursts(ads: DataFrame, as_of: date) -> DataFrame:
    """Group each funder's consecutive delivery days into bursts and find each burst's peak day."""
    counts = running_counts(
        with_delivery(ads, as_of).filter("days_running >= 1"), "funding_entity"
    )
    is_burst_start = F.col("running") == F.col("change")
    burst_id = F.count_if(is_burst_start).over(
        Window.partitionBy("funding_entity").orderBy("day")
    )
    return (
        counts.withColumn("burst", burst_id)
        .groupBy("funding_entity", "burst")
        .agg(
            F.min("day").alias("burst_start"),
            F.date_sub(F.max("day"), 1).alias("burst_end"),
            F.sum("started").alias("ad_count"),
            F.max("running").alias("peak_ads"),
            F.expr("min_by(day, struct(-running, day))").alias("peak_day"),
        )
        .drop("burst")
    )


def page_identity_history(ads: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return the history of (page name, funder) pairs for pages seen with more than one pair."""
    identity_cols = ("page_id", "page_name", "funding_entity")
    identities = materialize(
        sightings.select(*identity_cols, "id", "captured_at")
        .union(ads.select(*identity_cols, "id", "capture_date_time"))
        .filter("page_id IS NOT NULL AND page_name IS NOT NULL")
        .groupBy(*identity_cols)
        .agg(
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
            F.count_distinct("id").alias("ad_count"),
        ),
        "identities",
    )
    identity_counts = identities.groupBy("page_id").agg(
        F.count("*").alias("identities")
    )
    return skew_safe_join(
        identities, identity_counts.filter("identities > 1"), "page_id", how="inner"
    )
