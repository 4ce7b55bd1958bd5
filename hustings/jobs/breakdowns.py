"""Report tables that are too large or too specialised to be rebuilt with every refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from hustings import schemas
from hustings.config import NEVER_REFRESHED, ReportRules
from hustings.jobs.reports import ReportInputs, add_audit_columns
from hustings.operators.facts import (
    daily_demographic_facts,
    daily_facts,
    reported_spans,
)
from hustings.operators.reports import region_totals, spend_subtotals
from hustings.sources.warehouse import Warehouse, overwrite_table


def refresh_demographic_facts(
    warehouse: Warehouse,
    inputs: ReportInputs,
    demographics: DataFrame,
    rules: ReportRules,
    now: datetime,
    since: datetime = NEVER_REFRESHED,
) -> DataFrame:
    """Overwrite the facts by age and gender using only the ads captured after ``since``."""
    facts = daily_demographic_facts(*inputs, demographics, rules, since)
    return overwrite_table(
        warehouse, schemas.DEMOGRAPHIC_FACTS, add_audit_columns(facts, now)
    )


def refresh_region_totals(
    warehouse: Warehouse, inputs: ReportInputs, regions: DataFrame, rules: ReportRules
) -> DataFrame:
    """Overwrite the totals by day, funder and region."""
    spans = reported_spans(inputs.ads, inputs.labels, rules)
    totals = region_totals(spans, regions, inputs.rates, rules)
    return overwrite_table(warehouse, schemas.REGION_TOTALS, totals)


def refresh_subtotals(
    warehouse: Warehouse, inputs: ReportInputs, rules: ReportRules
) -> DataFrame:
    """Overwrite the subtotals for the dashboard's month, party and stance filters."""
    subtotals = spend_subtotals(daily_facts(*inputs, rules))
    return overwrite_table(warehouse, schemas.SPEND_SUBTOTALS, subtotals)
