"""Queries about ad audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings.analytics import audiences
from hustings.config import ReportRules
from hustings.models import segments
from hustings.plans.inputs import RULES, Inputs, new_warehouse


def party_audience_profile(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Compare each party's audience by age and gender with that of all political advertising."""
    inputs = Inputs(spark, data_dir)
    return audiences.party_audience_profile(inputs.facts(rules), inputs.demographics)


def funder_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each funder targets a single gender, age band or region."""
    inputs = Inputs(spark, data_dir)
    return audiences.funder_targeting(inputs.ads, inputs.demographics, inputs.regions)


def similar_audience_funders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each funder's five nearest neighbours by audience age and gender distribution."""
    inputs = Inputs(spark, data_dir)
    return audiences.similar_audience_funders(inputs.ads, inputs.demographics)


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's audience segment and its distance from the segment's centre."""
    inputs = Inputs(spark, data_dir)
    return segments.audience_segments(
        new_warehouse(spark), inputs.ads, inputs.demographics
    )
