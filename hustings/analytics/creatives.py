"""Ad creative analytics: top creatives, reuse across funders, test variants and link domains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.analytics.funders import top_funder_by_ad_count
from hustings.functions.ranges import best_estimate, stable, sum_or_zero
from hustings.functions.text import link_domain, text_digest
from hustings.operators.funders import attach_affiliations, resolve_affiliations
from hustings.operators.relational import top_n_per_group
from hustings.operators.reports import attach_creatives
from hustings.schemas import CREATIVE


def party_top_creatives(facts: DataFrame, ads: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each party's top creatives by spend. ``facts`` must include ``creative_key``."""
    aggregations = {
        "spend": sum_or_zero("spend_gbp_mid"),
        "impressions": sum_or_zero("impressions_mid"),
        "instances": F.count_distinct("ad_id"),
        "first_ad_id": F.min("ad_id"),
        "first_day": F.min("delivery_day"),
        "last_day": F.max("delivery_day"),
    }
    creatives = facts.groupBy("affiliation_party", "creative_key").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    order_by = [stable("spend").desc(), "first_ad_id"]
    top_creatives = top_n_per_group(
        creatives, ["affiliation_party"], order_by, top_n, "spend_rank"
    )
    with_text = attach_creatives(top_creatives, ads, "first_ad_id")
    return with_text.select("affiliation_party", "spend_rank", *CREATIVE, *aggregations)


def shared_creatives(ads: DataFrame, labels: DataFrame) -> DataFrame:
    """Find creative bodies used by multiple funders, along with the first ad to use each."""
    # Structs compare field by field, so this orders by start time (nulls last), then by id.
    first_use_key = (
        "struct(delivery_start_time IS NULL, delivery_start_time, id, funding_entity)"
    )
    usage_by_funder = (
        ads.filter("funding_entity IS NOT NULL AND creative_body != ''")
        .groupBy(text_digest("creative_body").alias("body_key"), "funding_entity")
        .agg(
            F.count("*").alias("ad_count"), F.min(F.expr(first_use_key)).alias("debut")
        )
    )
    counts = {
        "ad_count": F.sum("ad_count"),
        "funder_count": F.count("*"),
        "party_count": F.size(F.collect_set("affiliation_party")).cast("bigint"),
    }
    shared_bodies = (
        attach_affiliations(usage_by_funder, resolve_affiliations(labels))
        .groupBy("body_key")
        .agg(
            F.min("debut").alias("debut"),
            *(expr.alias(name) for name, expr in counts.items()),
        )
        .filter("funder_count > 1")
        .withColumn("first_ad_id", F.col("debut.id"))
    )
    return attach_creatives(shared_bodies, ads, "first_ad_id").selectExpr(
        "first_ad_id",
        "creative_body",
        "debut.funding_entity AS first_funder",
        "debut.delivery_start_time AS first_start",
        *counts,
    )


def creative_test_families(ads: DataFrame) -> DataFrame:
    """Find bodies a page ran with multiple headlines or links, and the top variant by impressions."""
    body_col, *link_cols = CREATIVE
    variants = (
        ads.filter("page_id IS NOT NULL AND creative_body IS NOT NULL")
        .groupBy("page_id", text_digest(body_col).alias("body_key"), *link_cols)
        .agg(
            F.min("id").alias("first_ad_id"),
            F.count("*").alias("ads"),
            sum_or_zero(best_estimate("impressions")).alias("shown"),
        )
    )
    return (
        variants.groupBy("page_id", "body_key")
        .agg(
            F.min("first_ad_id").alias("family_id"),
            F.sum("ads").alias("ad_count"),
            F.count("*").alias("variant_count"),
            F.sum("shown").alias("impressions"),
            F.expr(
                "min(struct(-shown, first_ad_id, shown, creative_link_title)) AS leader"
            ),
        )
        .filter("variant_count > 1")
        .selectExpr(
            "family_id",
            "page_id",
            "ad_count",
            "variant_count",
            "impressions",
            "leader.first_ad_id AS leading_ad_id",
            "leader.creative_link_title AS leading_title",
            "try_divide(leader.shown, impressions) AS leading_share",
        )
    )


def link_domain_reach(ads: DataFrame) -> DataFrame:
    """Aggregate ads, funders and impressions by link domain, with the top funder by ad count."""
    domain_funder_totals = (
        ads.groupBy(
            link_domain("creative_link_caption").alias("domain"), "funding_entity"
        )
        .agg(
            F.count("*").alias("ad_count"),
            F.sum(best_estimate("impressions")).alias("shown"),
        )
        .filter("domain IS NOT NULL")
    )
    return domain_funder_totals.groupBy("domain").agg(
        F.sum("ad_count").alias("ad_count"),
        F.count("funding_entity").alias("funder_count"),
        sum_or_zero("shown").alias("impressions"),
        top_funder_by_ad_count().alias("top_funder"),
    )
