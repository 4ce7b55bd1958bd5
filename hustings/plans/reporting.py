"""Queries that build the dashboard tables and reconcile them with the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings import schemas
from hustings.analytics import reconciliation
from hustings.config import ReportRules
from hustings.jobs import breakdowns
from hustings.jobs import reports as report_jobs
from hustings.jobs.cycle import run_cycle
from hustings.jobs.dimensions import refresh_rates
from hustings.operators import delivery, facts, reports, spot_checks
from hustings.operators.publishing import drop_superseded, merge_uploads, pending_rows
from hustings.plans.inputs import (
    RECENT_CAPTURE_CUTOFF,
    RULES,
    Inputs,
    previous_report_rules,
    new_warehouse,
    now,
)
from hustings.sources.scratch import Scratch, materialize
from hustings.sources.warehouse import overwrite_table


def run_full_cycle(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Run all six jobs, from ingestion to reporting, and return the daily totals."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(
        *schemas.AD_TABLES, *schemas.DIMENSIONS, schemas.PUBLISHED_ADS
    )
    return run_cycle(warehouse, inputs, rules, now())


def refresh_reports(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Rebuild all report tables and return the stored spend and impressions per day and funder."""
    inputs = Inputs(spark, data_dir).report_inputs()
    return report_jobs.refresh_reports(new_warehouse(spark), inputs, rules, now())


def daily_totals(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Aggregate ad spend and impressions by day and funder without writing any tables."""
    inputs = Inputs(spark, data_dir).report_inputs()
    return reports.daily_totals(facts.daily_facts(*inputs, rules))


def refresh_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rate service's latest quotes and return the daily exchange rates."""
    inputs = Inputs(spark, data_dir)
    rates = refresh_rates(
        inputs.warehouse(schemas.EXCHANGE_RATES), inputs.rate_responses
    )
    return rates.drop("fetched_at")


def delivery_windows(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return each ad's start date, end date, running status and duration in days."""
    return delivery.delivery_window(Inputs(spark, data_dir).ads, rules.as_of)


def day_calendar(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return the reporting calendar with daily counts of starting and running ads."""
    return delivery.day_calendar(Inputs(spark, data_dir).ads, rules)


def daily_facts(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Rebuild and return the fact table of daily GBP spend and impressions per reported ad."""
    inputs = Inputs(spark, data_dir).report_inputs()
    stored_facts = report_jobs.rebuild_facts(new_warehouse(spark), inputs, rules, now())
    return stored_facts.drop("added_date_time")


def daily_facts_unfilled(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return daily facts for recently captured ads, keeping null bounds and conflicting labels."""
    inputs = Inputs(spark, data_dir).report_inputs()
    return facts.daily_facts_unfilled(*inputs, rules, since=RECENT_CAPTURE_CUTOFF)


def daily_facts_carried_rates(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return daily facts, forward-filling missing exchange rates to retain foreign-currency ads."""
    return facts.daily_facts_carried_rates(
        *Inputs(spark, data_dir).report_inputs(), rules
    )


def incremental_facts(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Incrementally update and return the published ads' facts, recomputing only affected ads."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    report_inputs = inputs.report_inputs()
    with Scratch(spark, "published") as scratch:
        previous_ads = scratch.keep(_published_without_text(inputs))
        report_jobs.rebuild_facts(
            warehouse,
            report_inputs._replace(ads=previous_ads),
            previous_report_rules(rules),
            now(),
        )
        merged_ads = scratch.keep(
            merge_uploads(
                previous_ads, pending_rows(inputs.ads).select(previous_ads.columns)
            )
        )
        report_jobs.incremental_facts(
            warehouse, report_inputs._replace(ads=merged_ads), rules, now()
        )
    return warehouse.read(schemas.DAILY_FACTS).drop("added_date_time")


def top_creatives(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Aggregate spend by day, funder and creative text, keeping groups that pass the threshold."""
    totals = report_jobs.creative_totals(Inputs(spark, data_dir).report_inputs(), rules)
    return overwrite_table(new_warehouse(spark), schemas.TOP_CREATIVES, totals)


def daily_demographic_facts(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return each ad's daily spend and impressions by audience age and gender."""
    inputs = Inputs(spark, data_dir)
    stored_facts = breakdowns.refresh_demographic_facts(
        new_warehouse(spark), inputs.report_inputs(), inputs.demographics, rules, now()
    )
    return stored_facts.drop("added_date_time")


def daily_region_totals(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return each funder's daily spend and impressions by audience region."""
    inputs = Inputs(spark, data_dir)
    return breakdowns.refresh_region_totals(
        new_warehouse(spark), inputs.report_inputs(), inputs.regions, rules
    )


def spend_subtotals(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return subtotals for every combination of the dashboard's month, party and stance filters."""
    inputs = Inputs(spark, data_dir).report_inputs()
    return breakdowns.refresh_subtotals(new_warehouse(spark), inputs, rules)


def spend_reconciliation(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Reconcile declared and reported spend, breaking down the difference by exclusion rule."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.spend_reconciliation(inputs.ads, inputs.rates, rules)


def missing_rate_days(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return the currencies and dates for which a missing rate excludes ads from the reports."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.missing_rate_days(inputs.ads, inputs.rates, rules)


def report_restatement(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return the changes to previously published daily figures after including newer polls."""
    inputs = Inputs(spark, data_dir)
    published_ads = materialize(_published_without_text(inputs), "published")
    previous_spans = facts.reported_spans(
        published_ads, inputs.labels, previous_report_rules(rules)
    )
    return reconciliation.report_restatement(
        previous_spans,
        inputs.spans(rules),
        inputs.rates,
        rules,
        until=previous_report_rules(rules).as_of,
    )


def spot_check_daily(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Preview ten ad-day rows with the inputs and results of the daily calculation."""
    inputs = Inputs(spark, data_dir)
    return spot_checks.preview_daily(inputs.ads, inputs.rates, rules)


def spot_check_affiliated(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Preview ten ad-day rows for named funders with their raw labels."""
    return spot_checks.preview_affiliated(
        *Inputs(spark, data_dir).report_inputs(), rules
    )


def spot_check_demographic(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Preview ten ad-day rows broken down by age and gender."""
    inputs = Inputs(spark, data_dir)
    return spot_checks.preview_demographic(
        *inputs.report_inputs(), inputs.demographics, rules
    )


def _published_without_text(inputs: Inputs) -> DataFrame:
    return drop_superseded(inputs.published_ads.drop(*schemas.CREATIVE, "snapshot_url"))
