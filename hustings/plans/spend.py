"""Queries for spend analysis and forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings.analytics import spend
from hustings.config import ReportRules
from hustings.models import forecast, missing_spend
from hustings.operators.facts import daily_facts_carried_rates
from hustings.operators.publishing import published_as_of
from hustings.plans.inputs import RULES, Inputs, previous_report_rules, new_warehouse
from hustings.schemas import CREATIVE
from hustings.sources.scratch import materialize


def party_daily_trend(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return each party's gap-filled daily spend with seven-day rolling and cumulative totals."""
    return spend.party_daily_trend(Inputs(spark, data_dir).facts(rules))


def stance_share_of_voice(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return each stance's share of weekly spend and impressions."""
    return spend.stance_share_of_voice(Inputs(spark, data_dir).facts(rules))


def weekly_funder_ranking(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return each week's top 20 funders by spend, with their rank in the previous week."""
    return spend.weekly_funder_ranking(Inputs(spark, data_dir).facts(rules))


def cost_per_thousand(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return each funder's cost per thousand impressions (CPM), with lower and upper bounds."""
    return spend.cost_per_thousand(Inputs(spark, data_dir).facts(rules))


def spend_spikes(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Detect spikes in each funder's daily spend relative to the preceding week."""
    return spend.spend_spikes(Inputs(spark, data_dir).facts(rules), rules.cutoff)


def approx_daily_spend_quantiles(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return approximate quantiles of daily spend per ad, by party and month."""
    return spend.daily_spend_quantiles(Inputs(spark, data_dir).facts(rules))


def impute_missing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ad's spend from its impressions, duration and currency."""
    return missing_spend.impute_missing_spend(
        new_warehouse(spark), Inputs(spark, data_dir).ads
    )


def forecast_funder_spend(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Forecast each reported funder's daily spend for the next seven days.

    Exchange rates are forward-filled so that a missing quote is not mistaken for a pause in spend.
    """
    facts = daily_facts_carried_rates(*Inputs(spark, data_dir).report_inputs(), rules)
    return forecast.forecast_funder_spend(facts, rules.as_of)


def forecast_backtest(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return the error of the previous report's forecast and a no-change baseline, by horizon.

    To avoid look-ahead bias, the forecast uses the ads as published on that report's date.
    """
    inputs = Inputs(spark, data_dir)
    previous_rules = previous_report_rules(rules)
    ads_snapshot = published_as_of(
        inputs.published_ads.drop(*CREATIVE), inputs.polls, previous_rules.as_of
    )
    historical_facts = daily_facts_carried_rates(
        materialize(ads_snapshot, "known"), inputs.rates, inputs.labels, previous_rules
    )
    actual_facts = daily_facts_carried_rates(*inputs.report_inputs(), rules)
    return forecast.forecast_error(
        forecast.forecast_funder_spend(historical_facts, previous_rules.as_of),
        actual_facts,
    )
