"""Queries about ad creatives and their text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings.analytics import creatives, wording
from hustings.config import ReportRules
from hustings.models import affiliation, sentiment, topics
from hustings.operators.facts import reported_spans, prorate_daily
from hustings.operators.reports import with_creative_key
from hustings.plans.inputs import RULES, Inputs, new_warehouse


def party_top_creatives(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return each party's top ten creatives by spend."""
    inputs = Inputs(spark, data_dir)
    spans = reported_spans(with_creative_key(inputs.ads), inputs.labels, rules)
    return creatives.party_top_creatives(
        prorate_daily(spans, inputs.rates, rules), inputs.ads
    )


def shared_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical texts paid for by multiple funders, and the funder that ran each first."""
    inputs = Inputs(spark, data_dir)
    return creatives.shared_creatives(inputs.ads, inputs.labels)


def creative_test_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts that a page tested with different headlines or links, and the leading variant."""
    return creatives.creative_test_families(Inputs(spark, data_dir).ads)


def link_domain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain that ads link to, with its funder count and top funder."""
    return creatives.link_domain_reach(Inputs(spark, data_dir).ads)


def party_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty words that best distinguish each party's ads from other parties' ads."""
    inputs = Inputs(spark, data_dir)
    return wording.party_distinctive_words(inputs.ads, inputs.labels)


def frequent_slogans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word trigrams that appear in at least 1% of ads."""
    return wording.frequent_slogans(Inputs(spark, data_dir).ads)


def reworded_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate texts that differ only by a place name or a few words."""
    return wording.reworded_creatives(Inputs(spark, data_dir).ads)


def creative_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant topic of each distinct text, with the topic's top terms."""
    inputs = Inputs(spark, data_dir)
    return topics.creative_topics(new_warehouse(spark), inputs.ads, inputs.keywords)


def ad_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's sentiment score with its positive and negative word counts."""
    scored = sentiment.ad_sentiment(Inputs(spark, data_dir).ads)
    return scored.selectExpr(
        "id AS ad_id", "funding_entity", "positive_words", "negative_words", "sentiment"
    )


def creative_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weekly sentiment of each party's new ads with that of all new ads."""
    inputs = Inputs(spark, data_dir)
    return sentiment.weekly_party_sentiment(inputs.ads, inputs.labels)


def predict_ad_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ad's stance from its text alone, including ads without a funder."""
    inputs = Inputs(spark, data_dir)
    stances = affiliation.predict_ad_stance(
        new_warehouse(spark), inputs.ads, inputs.labels
    )
    return stances.drop("funding_entity")
