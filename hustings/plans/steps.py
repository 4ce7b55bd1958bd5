"""Individual job steps, for tracing why a row was included in or excluded from a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings import schemas
from hustings.config import ReportRules
from hustings.operators import (
    activity,
    changes,
    delivery,
    facts,
    funders,
    publishing,
    quality,
)
from hustings.operators import rates as rate_operators
from hustings.operators import reports as report_operators
from hustings.operators.relational import skew_safe_join
from hustings.plans.inputs import RECENT_CAPTURE_CUTOFF, RULES, Inputs
from hustings.sources.archive import read_sightings
from hustings.sources.label_sheet import parse_label_sheet

_SIGHTING = ("response_id", "entry_pos")
_AD = ("id", "funding_entity", "currency")
_ACTIVITY = ("id", "funding_entity", "active", "became_inactive", "batch_id")


def record_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the landed polls append to the sighting log."""
    return activity.record_sightings(
        read_sightings(Inputs(spark, data_dir).pages, fields=())
    )


def explode_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid regional shares of all sightings, including those not persisted."""
    return changes.explode_regions(
        _read_sightings_with_audience(spark, data_dir, "regions"), *_SIGHTING
    )


def explode_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid age and gender shares of all sightings, including those not persisted."""
    sightings = _read_sightings_with_audience(spark, data_dir, "demographics")
    return changes.explode_demographics(sightings, *_SIGHTING)


def distribution_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag changes to the region and demographic distributions in each sighting of a stored ad."""
    inputs = Inputs(spark, data_dir)
    audience_cols = tuple(changes.DISTRIBUTIONS)
    stored = inputs.stored_versions().select(
        "id", F.struct(*audience_cols).alias("stored")
    )
    change_flags = (
        changes.distribution_changed(F.col("stored")[name], F.col(name)).alias(
            f"{name}_changed"
        )
        for name in audience_cols
    )
    joined = skew_safe_join(
        read_sightings(inputs.pages, audience_cols), stored, "id", how="inner"
    )
    return joined.select("response_id", "list_pos", "id", *change_flags)


def seen_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ads that appear in the latest logged poll."""
    inputs = Inputs(spark, data_dir)
    seen_ads = activity.seen_in_batch(
        inputs.ads, inputs.sighting_log, _latest_logged_batch_id(inputs)
    )
    return seen_ads.select(*_ACTIVITY)


def missing_from_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored ads that are missing from the latest logged poll and not marked inactive."""
    inputs = Inputs(spark, data_dir)
    batch_id = _latest_logged_batch_id(inputs)
    return activity.missing_from_batch(
        inputs.ads, inputs.sighting_log, batch_id
    ).select(*_ACTIVITY)


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ads pending publication."""
    return publishing.pending_rows(Inputs(spark, data_dir).ads)


def publishable_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label rows to publish in the next run."""
    return publishing.publishable_affiliations(Inputs(spark, data_dir).labels)


def drop_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the published ads, keeping the latest version of each."""
    return publishing.drop_superseded(Inputs(spark, data_dir).published_ads)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate published ad IDs with their row counts."""
    return quality.duplicate_keys(Inputs(spark, data_dir).published_ads, "id")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all published ad rows whose ID is not unique."""
    return quality.check_unique(Inputs(spark, data_dir).published_ads, "id")


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label sheet lines with a party or stance outside the allowed values."""
    lines = parse_label_sheet(Inputs(spark, data_dir).label_sheet)
    complete_lines = lines.filter("reason IS DISTINCT FROM 'too_few_fields'")
    return quality.check_domains(complete_lines).select(
        "line_no", *schemas.LABELLED_FUNDER
    )


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored label rows that violate the published table's not-null constraints."""
    table = schemas.PUBLISHED_AFFILIATIONS
    return quality.check_required(Inputs(spark, data_dir).labels, table).select(
        *table.columns
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned demographic rows, which have no matching stored ad."""
    inputs = Inputs(spark, data_dir)
    return quality.check_references(inputs.demographics, inputs.ads)


def distinct_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label rows with exact duplicates removed."""
    return funders.distinct_affiliations(Inputs(spark, data_dir).labels)


def attach_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ad to the resolved party and stance used for reporting."""
    inputs = Inputs(spark, data_dir)
    labels = funders.resolve_affiliations(inputs.labels)
    return funders.attach_affiliations(inputs.ads.select(*_AD), labels)


def attach_labelled_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each ad to all of its funder's label rows that have a party or stance."""
    inputs = Inputs(spark, data_dir)
    return funders.attach_labelled_affiliations(inputs.ads.select(*_AD), inputs.labels)


def count_large_labelled_funders(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Count funders above the threshold when their spend is summed once per non-empty label row."""
    inputs = Inputs(spark, data_dir)
    return funders.count_large_labelled_funders(
        inputs.ads, inputs.labels, rules.funder_threshold
    )


def keep_large_funders(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return the ads whose funder passes the spend threshold."""
    ads = Inputs(spark, data_dir).ads
    large_funders = funders.large_funders(ads, rules.funder_threshold)
    return funders.keep_large_funders(ads.select(*_AD), large_funders)


def route_ads(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return the ads eligible for reporting by currency and funder, with their assigned route."""
    return facts.route_ads(
        Inputs(spark, data_dir).ads.select(*_AD), rules.base_currency
    )


def captured_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ads whose current version was captured since ``RECENT_CAPTURE_CUTOFF``."""
    recent_ads = facts.captured_since(
        Inputs(spark, data_dir).ads, RECENT_CAPTURE_CUTOFF
    )
    return recent_ads.select(*_AD, "capture_date_time")


def delivery_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest start date and latest stop date, which bound the calendar."""
    return delivery.delivery_bounds(Inputs(spark, data_dir).ads)


def day_spine(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return the date spine for the reporting calendar."""
    return delivery.day_spine(delivery_bounds(spark, data_dir), rules)


def attach_delivery(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Join each published ad row to the delivery window of its current stored version."""
    inputs = Inputs(spark, data_dir)
    windows = delivery.delivery_window(inputs.ads, rules.as_of)
    return delivery.attach_delivery(
        inputs.published_ads.select(*_AD, "batch_id"), windows
    )


def after_cutoff(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Clip each ad's delivery window to the calendar dates after the cutoff."""
    spans = facts.calendar_spans(Inputs(spark, data_dir).ads, rules)
    return delivery.after_cutoff(spans, rules.cutoff).select(
        "ad_id", "first_day", "last_day"
    )


def expand_days(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Explode each ad into one row per delivery day in the calendar."""
    spans = facts.calendar_spans(Inputs(spark, data_dir).ads, rules)
    return delivery.expand_days(spans).select("ad_id", "delivery_day", "currency")


def attach_fx(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Join ad-day rows to their exchange rates, dropping rows that cannot be converted."""
    ad_days = expand_days(spark, data_dir, rules).filter("currency IS NOT NULL")
    rates = Inputs(spark, data_dir).rates
    return rate_operators.attach_fx(ad_days, rates, rules.base_currency).drop(
        "rate_date"
    )


def attach_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored ad's ID and funder to the ad's age and gender shares."""
    inputs = Inputs(spark, data_dir)
    ads = inputs.ads.selectExpr("id AS ad_id", "funding_entity")
    return facts.attach_demographics(ads, inputs.demographics)


def attach_creatives(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Join each reported ad's reportable date range to its four creative text columns."""
    inputs = Inputs(spark, data_dir)
    spans = inputs.spans(rules).select("ad_id", "first_day", "last_day")
    return report_operators.attach_creatives(spans, inputs.ads)


def _read_sightings_with_audience(
    spark: SparkSession, data_dir: str, audience: str
) -> DataFrame:
    sightings = read_sightings(Inputs(spark, data_dir).pages, (audience,))
    return sightings.withColumnRenamed("list_pos", "entry_pos")


def _latest_logged_batch_id(inputs: Inputs) -> Column:
    return inputs.sighting_log.agg(F.max("batch_id")).scalar()
