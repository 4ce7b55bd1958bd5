"""Queries about political ads on other platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings.analytics import platforms
from hustings.config import ReportRules
from hustings.jobs.platforms import load_downloads
from hustings.plans.inputs import RULES, Inputs, new_warehouse


def load_platform_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load other platforms' records as of their latest weekly download."""
    return load_downloads(new_warehouse(spark), Inputs(spark, data_dir).downloads)


def merge_other_archives(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return each funder's daily spend in the tracked archive and on each other platform."""
    inputs = Inputs(spark, data_dir)
    records = load_downloads(new_warehouse(spark), inputs.downloads)
    facts = inputs.facts(rules)
    return platforms.merge_other_archives(
        facts, records, *inputs.report_inputs(), rules
    )
