"""Ad audience analytics by age, gender and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.ranges import apportion, best_estimate, stable, sum_or_zero
from hustings.operators.facts import attach_demographics
from hustings.operators.neighbours import nearest_neighbours
from hustings.operators.relational import skew_safe_join, with_global_row_number
from hustings.operators.sparse_vectors import sparse_vectors

# An ad is narrowly targeted if one gender, age band or region has at least this audience share.
NARROW_TARGETING_THRESHOLD = 0.9

# Round profiles to this many decimals so that floating-point error does not affect equality.
_PROFILE_DECIMALS = 13


def party_audience_profile(facts: DataFrame, demographics: DataFrame) -> DataFrame:
    """Aggregate spend and impressions by party, age and gender, with ``lift`` relative to all ads.

    Facts are pre-aggregated per ad before the join to demographics. The window functions run only
    on the aggregated result, which has one row per party and audience group.
    """
    ad_totals = facts.groupBy("ad_id", "affiliation_party").agg(
        sum_or_zero("spend_gbp_mid").alias("spend"),
        sum_or_zero("impressions_mid").alias("impressions"),
    )
    weighted_sums = (
        F.sum(apportion(F.col(name), F.col("percentage"))).alias(name)
        for name in ("spend", "impressions")
    )
    groups = attach_demographics(ad_totals, demographics).groupBy(
        "affiliation_party", "age", "gender"
    )

    def sum_impressions_by(*keys: str) -> Column:
        return F.sum("impressions").over(Window.partitionBy(*keys))

    overall_share = F.try_divide(
        sum_impressions_by("age", "gender"), sum_impressions_by()
    )
    return (
        groups.agg(*weighted_sums)
        .withColumn(
            "share",
            F.try_divide("impressions", sum_impressions_by("affiliation_party")),
        )
        .withColumn("lift", F.try_divide("share", overall_share))
    )


def funder_targeting(
    ads: DataFrame, demographics: DataFrame, regions: DataFrame
) -> DataFrame:
    """Count each funder's ads delivered almost entirely to one gender, age band or region."""
    shares = demographics.selectExpr(
        "ad_id",
        "percentage",
        "stack(2, 'gender', gender, 'age', age) AS (aspect, label)",
    ).union(regions.selectExpr("ad_id", "percentage", "'region'", "region"))
    dimensions = ("gender", "age", "region")

    def is_narrowly_targeted(dimension: str) -> Column:
        share = F.when(F.col("aspect") == dimension, F.col("share"))
        return (
            stable(F.max(share) / F.sum(share)) >= NARROW_TARGETING_THRESHOLD
        ).alias(dimension)

    targeting_flags = (
        shares.filter("percentage > 0")
        .groupBy("ad_id", "aspect", "label")
        .agg(F.sum("percentage").alias("share"))
        .groupBy("ad_id")
        .agg(*map(is_narrowly_targeted, dimensions))
    )
    return (
        ads.join(targeting_flags, F.expr("id = ad_id"), "left")
        .groupBy("funding_entity")
        .agg(
            F.count("*").alias("ad_count"),
            F.count("ad_id").alias("measured_ads"),
            *(
                F.count_if(dimension).alias(f"single_{dimension}_ads")
                for dimension in dimensions
            ),
            F.count_if(F.expr(" AND ".join(dimensions))).alias("microtargeted_ads"),
        )
    )


def audience_groups(demographics: DataFrame) -> DataFrame:
    """Assign a zero-based ``index`` to each distinct combination of ``age`` and ``gender``."""
    groups = with_global_row_number(
        demographics.select("age", "gender").distinct(), ["age", "gender"], "n"
    )
    return groups.selectExpr("age", "gender", "int(n - 1) AS index")


def audience_weights(shares: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Sum ``weight`` per key for each audience group in ``groups``, dropping zero totals."""
    totals = shares.groupBy(key, "age", "gender").agg(F.sum("weight").alias("weight"))
    return skew_safe_join(
        totals.filter("weight != 0"), groups, "age", "gender", how="inner"
    )


def similar_audience_funders(
    ads: DataFrame, demographics: DataFrame, count: int = 5
) -> DataFrame:
    """Find each named funder's nearest neighbours by impression-weighted audience profile."""
    ad_impressions = ads.filter("funding_entity IS NOT NULL").select(
        F.col("id").alias("ad_id"),
        F.col("funding_entity").alias("name"),
        best_estimate("impressions").alias("impressions"),
    )
    shares = attach_demographics(ad_impressions, demographics).withColumn(
        "weight", apportion(F.col("impressions"), F.col("percentage"))
    )
    weights = audience_weights(shares, audience_groups(demographics), "name")
    norms = weights.groupBy("name").agg(F.expr("sqrt(sum(weight * weight)) AS norm"))
    normalized = skew_safe_join(
        weights, norms.filter("norm > 0"), "name", how="inner"
    ).withColumn("value", F.round(F.expr("weight / norm"), _PROFILE_DECIMALS))
    profiles = sparse_vectors(normalized, "name")
    return nearest_neighbours(profiles, count).selectExpr(
        "name AS funding_entity", "neighbour", "rank AS neighbour_rank", "similarity"
    )
