"""Queries about poll and search term coverage, and ad lifetimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings.analytics import lifecycle, search_terms
from hustings.config import ReportRules
from hustings.jobs import backfill
from hustings.jobs.ingest import log_sightings
from hustings.plans.inputs import RULES, Inputs, new_warehouse
from hustings.schemas import SIGHTING_LOG
from hustings.sources.archive import read_sightings
from hustings.sources.warehouse import overwrite_table


def poll_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the landed polls' sightings and report the ads gained, retained and lost per poll."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(SIGHTING_LOG)
    log_sightings(warehouse, inputs.pages, inputs.polls)
    return lifecycle.poll_churn(warehouse.read(SIGHTING_LOG), inputs.polls)


def ad_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's observed periods of activity, accounting for pauses and restarts."""
    inputs = Inputs(spark, data_dir)
    return lifecycle.ad_activity_spells(inputs.sighting_log, inputs.polls, inputs.ads)


def observed_spend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend as reported from poll to poll, rather than prorated over an ad's lifetime."""
    inputs = Inputs(spark, data_dir)
    fields = ("funding_entity", "currency", "spend_lower", "spend_upper")
    return lifecycle.observed_spend_growth(
        inputs.ads, read_sightings(inputs.pages, fields)
    )


def ad_survival_curve(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Estimate each party's ad survival curve, treating still-running ads as right-censored."""
    inputs = Inputs(spark, data_dir)
    return lifecycle.ad_survival_curve(inputs.ads, inputs.labels, rules.as_of)


def approx_distinct_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each party's distinct ad count per day and trailing week from daily sketches."""
    inputs = Inputs(spark, data_dir)
    sketches = lifecycle.daily_ad_sketches(
        inputs.sighting_log, inputs.polls, inputs.ads, inputs.labels
    )
    stored_sketches = overwrite_table(
        new_warehouse(spark), lifecycle.DAILY_AD_SKETCHES, sketches
    )
    return lifecycle.trailing_distinct_ads(stored_sketches)


def keyword_daily_spend(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return daily spend per party and search term, without double-counting ads."""
    inputs = Inputs(spark, data_dir)
    spans = inputs.spans(rules)
    return search_terms.keyword_daily_spend(spans, inputs.keywords, inputs.rates, rules)


def search_term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between search terms' results and count the ads unique to each term."""
    return search_terms.search_term_overlap(Inputs(spark, data_dir).keywords)


def minimal_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the search terms to cover the most ads with the fewest terms."""
    return search_terms.minimal_search_terms(Inputs(spark, data_dir).keywords)


def backfill_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match search terms against ad text and flag whether a poll has recorded each match."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    return backfill.backfill_search_terms(
        warehouse, inputs.ads, inputs.polls, inputs.keywords
    )
