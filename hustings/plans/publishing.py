"""Queries that publish the store, validate it and reconcile it with its published copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings import schemas
from hustings.config import ReportRules
from hustings.jobs.publish import DETAILS, publish_batch, publish_details, transfer_ads
from hustings.jobs.validation import check_published_ids, validate_store
from hustings.operators import publishing
from hustings.plans.inputs import RULES, Inputs, new_warehouse


def publish_ads(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return the published ads after upserting pending ads and removing superseded rows."""
    warehouse = Inputs(spark, data_dir).warehouse(
        schemas.ADS,
        schemas.PUBLISHED_ADS,
        schemas.FUNDER_AFFILIATIONS,
        schemas.EXCHANGE_RATES,
    )
    return publish_batch(warehouse, rules)


def publish_ad_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the pending keyword, region and demographic rows."""
    tables = (detail.stored for detail in DETAILS.values())
    return publish_details(Inputs(spark, data_dir).warehouse(*tables))


def transfer_ads_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pending ads to CSV and return them as loaded by the receiving system."""
    return transfer_ads(Inputs(spark, data_dir).ads, new_warehouse(spark))


def publish_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ads that differ between the store and its published copy."""
    inputs = Inputs(spark, data_dir)
    return publishing.publish_drift(inputs.ads, inputs.published_ads)


def published_id_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published ad IDs by number of occurrences; duplicates block a report refresh."""
    return check_published_ids(
        new_warehouse(spark), Inputs(spark, data_dir).published_ads
    )


def validate_ad_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ads, audience rows and labels that fail the store's validation rules."""
    return validate_store(new_warehouse(spark), Inputs(spark, data_dir))
