"""Search term analytics: spend attribution, overlap and selection of terms to poll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.config import ReportRules
from hustings.functions.ranges import sum_or_zero
from hustings.operators.facts import prorate_daily
from hustings.sources.scratch import materialize


def _terms_per_ad(keywords: DataFrame) -> DataFrame:
    """Collect each ad's sorted ``terms``; the array is bounded by the terms ever configured."""
    return keywords.groupBy("ad_id").agg(
        F.sort_array(F.collect_set("keyword")).alias("terms")
    )


def _term_combinations(keywords: DataFrame) -> DataFrame:
    """Count ``ads`` per distinct set of ``terms``; the result has far fewer rows than ads."""
    combinations = (
        _terms_per_ad(keywords).groupBy("terms").agg(F.count("*").alias("ads"))
    )
    return materialize(combinations, "terms")


def keyword_daily_spend(
    spans: DataFrame, keywords: DataFrame, rates: DataFrame, rules: ReportRules
) -> DataFrame:
    """Sum daily spend by party and search term, both in full and split evenly over an ad's terms."""
    keyword_spans = spans.join(_terms_per_ad(keywords), "ad_id", "left").selectExpr(
        "*",
        "coalesce(array_size(terms), 1) AS term_count",
        "explode_outer(terms) AS keyword",
    )
    return (
        prorate_daily(keyword_spans, rates, rules)
        .groupBy("delivery_day", "affiliation_party", "keyword")
        .agg(
            F.count("*").alias("ad_count"),
            sum_or_zero("spend_gbp_mid").alias("spend_touching"),
            sum_or_zero(F.expr("spend_gbp_mid / term_count")).alias("spend_shared"),
        )
    )


def search_term_overlap(keywords: DataFrame) -> DataFrame:
    """Compute the shared ad count and Jaccard similarity for each pair of overlapping terms.

    Also counts the ads matched exclusively by each term.
    """
    term_matches = _term_combinations(keywords).withColumn(
        "keyword", F.explode("terms")
    )
    term_counts = term_matches.groupBy("keyword").agg(
        F.sum("ads").alias("keyword_ads"),
        F.expr("sum(IF(size(terms) = 1, ads, 0)) AS exclusive_ads"),
    )
    pairs = (
        term_matches.withColumn(
            "other_keyword", F.explode(F.array_remove("terms", F.col("keyword")))
        )
        .groupBy("keyword", "other_keyword")
        .agg(F.sum("ads").alias("shared"))
        .join(
            term_counts.selectExpr("keyword AS other_keyword", "keyword_ads AS other"),
            "other_keyword",
        )
    )
    return term_counts.join(pairs, "keyword", "left").selectExpr(
        "keyword",
        "other_keyword",
        "keyword_ads",
        "exclusive_ads",
        "coalesce(shared, 0) AS shared_ads",
        "coalesce(shared / (keyword_ads + other - shared), 0) AS overlap",
    )


def minimal_search_terms(keywords: DataFrame) -> DataFrame:
    """Select terms by greedy set cover: each step picks the term matching the most uncovered ads.

    Each iteration runs one small aggregation over the term combinations that are still uncovered.
    The final window functions process only one row per term.
    """
    combinations = _term_combinations(keywords)
    term_matches = combinations.withColumn("keyword", F.explode("terms"))
    selected_terms: list[str] = []

    def selected_terms_col() -> Column:
        return F.lit(selected_terms).cast("array<string>")

    while True:
        uncovered = term_matches.filter(
            ~F.arrays_overlap("terms", selected_terms_col())
        )
        gains = uncovered.groupBy("keyword").agg(F.sum("ads").alias("gain"))
        best = gains.orderBy(F.desc("gain"), "keyword").first()
        if best is None:
            break
        selected_terms.append(best["keyword"])

    first_covering_term = F.array_intersect(selected_terms_col(), "terms")[0]
    return (
        combinations.groupBy(first_covering_term.alias("keyword"))
        .agg(F.sum("ads").alias("new_ads"))
        .select(
            F.array_position(selected_terms_col(), F.col("keyword"))
            .cast("int")
            .alias("step"),
            "*",
        )
        .withColumn("covered_ads", F.expr("sum(new_ads) OVER (ORDER BY step)"))
        .withColumn("covered_share", F.expr("covered_ads / sum(new_ads) OVER ()"))
    )
