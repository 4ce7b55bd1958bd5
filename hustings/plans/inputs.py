"""Input tables and reporting rules shared by the named queries."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hustings import schemas
from hustings.config import ReportRules
from hustings.jobs.reports import ReportInputs
from hustings.jobs.setup import adopt_tables
from hustings.operators.changes import stored_versions
from hustings.operators.facts import reported_spans, prorate_daily
from hustings.sources.scratch import Scratch
from hustings.sources.tables import TableFolder
from hustings.sources.warehouse import Warehouse

# By default, the named queries report as of polling day in the 2019 general election.
RULES = ReportRules(as_of=date(2019, 12, 12))

# Offset from the reporting date to the previous report, for queries that compare two reports.
REPORT_INTERVAL = timedelta(days=9)

# Ads captured after this time count as recent.
RECENT_CAPTURE_CUTOFF = datetime(2019, 11, 25, tzinfo=UTC)


def previous_report_rules(rules: ReportRules) -> ReportRules:
    """Return ``rules`` with the reporting date moved back by ``REPORT_INTERVAL``."""
    return replace(rules, as_of=rules.as_of - REPORT_INTERVAL)


def _table_property(table: schemas.Table) -> property:
    return property(lambda self: self.read(table), doc=f"The table {table.name}.")


class Inputs(TableFolder):
    """A folder of input tables, with helpers for commonly used derived DataFrames."""

    pages = _table_property(schemas.ARCHIVE_PAGES)
    polls = _table_property(schemas.POLL_BATCHES)
    rate_responses = _table_property(schemas.RATE_RESPONSES)
    label_sheet = _table_property(schemas.LABEL_SHEET)
    downloads = _table_property(schemas.PLATFORM_DOWNLOADS)
    ads = _table_property(schemas.ADS)
    published_ads = _table_property(schemas.PUBLISHED_ADS)
    regions = _table_property(schemas.AD_REGIONS)
    demographics = _table_property(schemas.AD_DEMOGRAPHICS)
    keywords = _table_property(schemas.AD_KEYWORDS)
    sighting_log = _table_property(schemas.SIGHTING_LOG)
    rates = _table_property(schemas.EXCHANGE_RATES)
    labels = _table_property(schemas.FUNDER_AFFILIATIONS)

    def report_inputs(self) -> ReportInputs:
        """Return the stored ads, rates and labels."""
        return ReportInputs(self.ads, self.rates, self.labels)

    def stored_versions(self) -> DataFrame:
        """Return the stored ads with their region and demographic arrays."""
        return stored_versions(self.ads, self.regions, self.demographics)

    def spans(self, rules: ReportRules) -> DataFrame:
        """Return the reported ads with their labels and reportable date ranges."""
        return reported_spans(self.ads, self.labels, rules)

    def facts(self, rules: ReportRules) -> DataFrame:
        """Return the daily facts, including all ad columns."""
        return prorate_daily(self.spans(rules), self.rates, rules)

    def warehouse(self, *tables: schemas.Table) -> Warehouse:
        """Create a warehouse in the shared scratch directory, seeded with the given tables."""
        warehouse = new_warehouse(self.spark)
        adopt_tables(warehouse, self, tables)
        return warehouse


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, Scratch(spark, "warehouse").path)


def now() -> datetime:
    """Return the current UTC time, used as the load timestamp for written rows."""
    return datetime.now(UTC)
