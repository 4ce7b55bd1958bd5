"""Table schemas, keys and partitioning, shared by all readers, writers and data quality checks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple


class PartitionColumn(NamedTuple):
    """A partition column and the SQL expression that computes its value."""

    column: str
    sql_type: str
    value: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Attributes:
        columns: Column names and their SQL types, in order.
        key: The columns expected to uniquely identify a row; empty if duplicates are allowed.
        required: The non-nullable columns.
        optional: Lineage columns that may be missing from older data.
        partitions: Additional columns used to partition the table. They are chosen so that stable
            rows end up in partitions that later updates do not have to rewrite.
        state: A narrow table for frequently updated columns. Once created, it is the source of
            truth for those columns and references the current ``version`` of each row's content.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    partitions: tuple[PartitionColumn, ...] = ()
    state: Table | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def content(self) -> Table:
        """The versioned content of a table with a ``state``; initial rows have a null version."""
        return replace(self, columns={**self.columns, "version": "bigint"}, state=None)


CREATIVE = (
    "creative_body",
    "creative_link_caption",
    "creative_link_description",
    "creative_link_title",
)
BOUNDS = ("spend_lower", "spend_upper", "impressions_lower", "impressions_upper")
LABELS = ("affiliation_party", "affiliation_brexit")
SPEND_MEASURES = ("spend_gbp_lower", "spend_gbp_upper", "spend_gbp_mid")
IMPRESSION_MEASURES = ("impressions_lower", "impressions_upper", "impressions_mid")
MEASURES = SPEND_MEASURES + IMPRESSION_MEASURES

# Ad fields sourced from the archive, excluding the tracker's own metadata.
AD_CONTENT = {
    "id": "bigint",
    "creation_time": "timestamp",
    **dict.fromkeys(CREATIVE, "string"),
    "delivery_start_time": "timestamp",
    "delivery_stop_time": "timestamp",
    "currency": "string",
    "snapshot_url": "string",
    "page_id": "string",
    "page_name": "string",
    "funding_entity": "string",
    **dict.fromkeys(BOUNDS, "bigint"),
}
AUDIENCE_LISTS = {
    "regions": "array<struct<region:string,percentage:double>>",
    "demographics": "array<struct<age:string,gender:string,percentage:double>>",
}
AD_STATUS = {
    "batch_id": "bigint",
    "active": "boolean",
    "became_inactive": "timestamp",
    "uploaded": "boolean",
}
LABELLED_FUNDER = {"funding_entity": "string", **dict.fromkeys(LABELS, "string")}
MEASURE_COLUMNS = dict.fromkeys(MEASURES, "double")

POLLS_PER_RANGE = 32
BY_POLL_RANGE = PartitionColumn(
    "poll_range", "bigint", f"batch_id div {POLLS_PER_RANGE}"
)
BY_DELIVERY_MONTH = PartitionColumn(
    "delivery_month", "date", "trunc(delivery_day, 'month')"
)

# Landing tables.

ARCHIVE_PAGES = Table(
    "archive_pages",
    {
        "response_id": "bigint",
        "batch_id": "bigint",
        "crawl_id": "bigint",
        "search_term": "string",
        "page_no": "int",
        "captured_at": "timestamp",
        "country": "string",
        "ad_type": "string",
        "ad_status": "string",
        "body": "string",
    },
    required=("response_id", "batch_id", "crawl_id", "search_term", "captured_at"),
)
POLL_BATCHES = Table(
    "poll_batches",
    {
        "id": "bigint",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "active_only": "boolean",
        "search_terms": "array<string>",
    },
    key=("id",),
    required=("id", "start_time", "active_only"),
)
RATE_RESPONSES = Table(
    "rate_responses",
    {"fetch_id": "bigint", "fetched_at": "timestamp", "body": "string"},
    required=("fetch_id", "fetched_at"),
)
LABEL_SHEET = Table(
    "label_sheet",
    {"line_no": "bigint", "line": "string"},
    key=("line_no",),
    required=("line_no", "line"),
)
PLATFORM_DOWNLOADS = Table(
    "platform_downloads",
    {
        "line_no": "bigint",
        "platform": "string",
        "downloaded_on": "date",
        "line": "string",
    },
    key=("platform", "downloaded_on", "line_no"),
    required=("line_no", "platform", "downloaded_on", "line"),
)

# Store tables: the current version of every tracked entity.

# ``revision`` is the number of the commit that last modified the ad. Unlike ``batch_id``, it
# increases even when polls are replayed. ``sent`` indicates that this store has published the ad.
AD_STATE = Table(
    "ad_state",
    {
        "id": "bigint",
        "version": "bigint",
        **AD_STATUS,
        "revision": "bigint",
        "sent": "boolean",
    },
    key=("id",),
    partitions=(BY_POLL_RANGE,),
)
ADS = Table(
    "ads",
    {**AD_CONTENT, "capture_date_time": "timestamp", **AD_STATUS},
    key=("id",),
    required=("id", "capture_date_time", "batch_id", "uploaded"),
    state=AD_STATE,
)
# A hash of all compared fields of each ad's current version, used for change detection.
# ``audience_polls`` lists the polls that wrote its region and demographic rows, which identifies
# the partitions containing those rows.
AD_DIGESTS = Table(
    "ad_digests",
    {
        "id": "bigint",
        "batch_id": "bigint",
        "digest": "bigint",
        "audience_polls": "array<bigint>",
    },
    key=("id",),
    partitions=(BY_POLL_RANGE,),
)


def _declare_detail_table(name: str, columns: Mapping[str, str], key: str) -> Table:
    """Define a child table of ``ads`` whose rows are published independently."""
    columns = {
        "ad_id": "bigint",
        **columns,
        "batch_id": "bigint",
        "uploaded": "boolean",
    }
    return Table(
        name, columns, ("ad_id", key), tuple(columns), partitions=(BY_POLL_RANGE,)
    )


AD_REGIONS = _declare_detail_table(
    "ad_regions",
    {"list_pos": "int", "region": "string", "percentage": "double"},
    "list_pos",
)
AD_DEMOGRAPHICS = _declare_detail_table(
    "ad_demographics",
    {"list_pos": "int", "age": "string", "gender": "string", "percentage": "double"},
    "list_pos",
)
AD_KEYWORDS = _declare_detail_table("ad_keywords", {"keyword": "string"}, "keyword")
SIGHTING_LOG = Table(
    "batch_ad_ids",
    {"batch_id": "bigint", "ad_id": "bigint"},
    required=("batch_id", "ad_id"),
    partitions=(BY_POLL_RANGE,),
)
# Each poll retains the ``scope`` and ``guarded`` settings of the run that first ingested it.
POLL_LOG = Table(
    "poll_log",
    {
        **POLL_BATCHES.columns,
        "responses": "bigint",
        "applied": "boolean",
        "scope": "struct<country:string,ad_type:string,ad_status:string,platforms:array<string>>",
        "guarded": "boolean",
    },
    key=("id",),
    required=("id",),
)
# Tracks ingested responses. ``receipt`` is the number of the commit that ingested each one.
RESPONSE_LEDGER = Table(
    "response_ledger",
    {"batch_id": "bigint", "response_id": "bigint", "receipt": "bigint"},
    key=("response_id",),
    partitions=(BY_POLL_RANGE,),
)
# All parsed responses, one row per entry, retained so that polls can be replayed.
RECEIVED_ENTRIES = Table(
    "received_entries",
    {
        **ARCHIVE_PAGES.columns,
        **dict.fromkeys(("fault", "error_message", "reason", "detail"), "string"),
        "entry_count": "int",
        "ends_crawl": "boolean",
        "list_pos": "int",
        **AD_CONTENT,
        **AUDIENCE_LISTS,
        "platforms": "array<string>",
        "receipt": "bigint",
    },
    partitions=(PartitionColumn("receipt", "bigint", "receipt"),),
)
SEARCH_TERMS = Table(
    "search_terms",
    {"term": "string", "date_added": "timestamp"},
    key=("term",),
    required=("term",),
)
EXCHANGE_RATES = Table(
    "exchange_rates",
    {
        "currency": "string",
        "rate_date": "date",
        "gbp_value": "double",
        "fetch_id": "bigint",
        "fetched_at": "timestamp",
    },
    key=("currency", "rate_date"),
    required=("currency", "rate_date", "gbp_value"),
    optional=("fetch_id", "fetched_at"),
)
FUNDER_AFFILIATIONS = Table(
    "funder_affiliations",
    {**LABELLED_FUNDER, "date_added": "timestamp", "line_no": "bigint"},
    optional=("line_no",),
)
AD_VERSIONS = Table(
    "ad_versions",
    {
        **AD_CONTENT,
        **AUDIENCE_LISTS,
        "version_no": "int",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "boolean",
        "batch_id": "bigint",
        "changed_fields": "string",
    },
    key=("id", "version_no"),
)
BACKFILLED_KEYWORDS = Table(
    "backfilled_keywords",
    {
        "ad_id": "bigint",
        "keyword": "string",
        "mentions": "bigint",
        "term_batch_id": "bigint",
    },
    key=("ad_id", "keyword"),
)
PLATFORM_RECORDS = Table(
    "platform_records",
    {
        "platform": "string",
        "record_id": "string",
        "first_day": "date",
        "last_day": "date",
        "advertiser": "string",
        "currency": "string",
        "spend": "double",
        "impressions": "bigint",
        "downloaded_on": "date",
        "line_no": "bigint",
    },
    key=("platform", "record_id", "first_day"),
)

# Quarantined input and data quality check results.

QUARANTINED_RESPONSES = Table(
    "quarantined_responses",
    {
        "response_id": "bigint",
        "list_pos": "int",
        "batch_id": "bigint",
        "search_term": "string",
        "reason": "string",
        "detail": "string",
        "body": "string",
    },
    key=("response_id", "list_pos"),
)
QUARANTINED_LABELS = Table(
    "quarantined_labels", {**LABEL_SHEET.columns, "reason": "string"}, key=("line_no",)
)
QUARANTINED_DOWNLOADS = Table(
    "quarantined_downloads",
    {**PLATFORM_DOWNLOADS.columns, "reason": "string"},
    key=PLATFORM_DOWNLOADS.key,
)
QUARANTINED_LINES = Table(
    "quarantined_lines",
    {"file": "string", "line": "string", "reason": "string"},
    key=("file", "line"),
)
REPEATED_IDS = Table("repeated_ids", {"id": "bigint", "copies": "bigint"}, key=("id",))
RULE_VIOLATIONS = Table(
    "rule_violations",
    {
        "rule": "string",
        "ad_id": "bigint",
        "funding_entity": "string",
        "row_count": "bigint",
    },
    key=("rule", "ad_id", "funding_entity"),
)

# The published copy of the store, from which reports are built.


def _declare_published_table(table: Table) -> Table:
    """Define the published counterpart of a store table, without the ``uploaded`` flag."""
    return replace(
        table,
        name=f"published_{table.name}",
        columns={
            name: sql_type
            for name, sql_type in table.columns.items()
            if name != "uploaded"
        },
        required=tuple(name for name in table.required if name != "uploaded"),
    )


# ``revision`` is set on rows published by this store and null on rows from other loaders. The
# highest-ranked external row is retained in ``displaced`` as a fallback, because a correction may
# lower the rank of the store's row.
PUBLISHED_AD_STATE = Table(
    "published_ad_state",
    {
        **{
            name: sql_type
            for name, sql_type in _declare_published_table(AD_STATE).columns.items()
            if name != "sent"
        },
        "displaced": (
            "struct<batch_id:bigint,version:bigint,active:boolean,became_inactive:timestamp>"
        ),
    },
    key=("id",),
    partitions=(BY_POLL_RANGE,),
)
PUBLISHED_ADS = replace(_declare_published_table(ADS), state=PUBLISHED_AD_STATE)
PUBLISHED_REGIONS = _declare_published_table(AD_REGIONS)
PUBLISHED_DEMOGRAPHICS = _declare_published_table(AD_DEMOGRAPHICS)
PUBLISHED_KEYWORDS = _declare_published_table(AD_KEYWORDS)
PUBLISHED_RATES = _declare_published_table(EXCHANGE_RATES)
PUBLISHED_AFFILIATIONS = Table(
    "published_funder_affiliations", LABELLED_FUNDER, required=("funding_entity",)
)
TRANSFERRED_ADS = replace(
    PUBLISHED_ADS,
    name="transferred_ads",
    required=("id", "capture_date_time"),
    state=None,
)
CALENDAR = Table("calendar", {"day": "date"}, key=("day",), required=("day",))

# Report tables.

DELIVERY_WINDOWS = Table(
    "delivery_windows",
    {
        "ad_id": "bigint",
        "delivery_start": "date",
        "delivery_end": "date",
        "currently_running": "boolean",
        "days_running": "bigint",
        "batch_id": "bigint",
    },
    key=("ad_id",),
    required=("ad_id",),
    partitions=(BY_POLL_RANGE,),
)
FACT_COLUMNS = {
    "ad_id": "bigint",
    "delivery_day": "date",
    **LABELLED_FUNDER,
    "page_id": "string",
    "page_name": "string",
    **MEASURE_COLUMNS,
}
FEWEST_AD_BUCKETS = 4


def daily_facts_table(num_buckets: int) -> Table:
    """Define the fact table. Readers can use any ``num_buckets``, but writers must agree on it.

    Within a month, the poll range separates active ads from long-inactive ones, and bucketing
    limits an update to a subset of them. The bucket matches the partition ID that ``repartition``
    assigns.
    """
    bucket_partition = PartitionColumn(
        "ad_bucket", "int", f"pmod(hash(ad_id), {num_buckets})"
    )
    return Table(
        "daily_facts",
        {**FACT_COLUMNS, "batch_id": "bigint", "added_date_time": "timestamp"},
        key=("ad_id", "delivery_day"),
        required=("ad_id", "delivery_day", "added_date_time"),
        partitions=(BY_DELIVERY_MONTH, BY_POLL_RANGE, bucket_partition),
    )


DAILY_FACTS = daily_facts_table(FEWEST_AD_BUCKETS)
DEMOGRAPHIC_FACTS = Table(
    "demographic_facts",
    {
        **FACT_COLUMNS,
        "age": "string",
        "gender": "string",
        "added_date_time": "timestamp",
    },
    required=DAILY_FACTS.required,
    partitions=(BY_DELIVERY_MONTH,),
)
DAILY_TOTALS = Table(
    "daily_totals",
    {"delivery_day": "date", **LABELLED_FUNDER, **MEASURE_COLUMNS},
    key=("delivery_day", "funding_entity"),
    required=("delivery_day",),
    partitions=(BY_DELIVERY_MONTH,),
)
TOP_CREATIVES = Table(
    "top_creatives",
    {
        **DAILY_TOTALS.columns,
        **dict.fromkeys((*CREATIVE, "snapshot_url", "page_id", "page_name"), "string"),
        "instances": "bigint",
    },
    key=("delivery_day", "funding_entity", *CREATIVE),
    required=("delivery_day",),
    partitions=(BY_DELIVERY_MONTH,),
)
REGION_TOTALS = Table(
    "region_totals",
    {
        "delivery_day": "date",
        **LABELLED_FUNDER,
        "region": "string",
        **MEASURE_COLUMNS,
        "ad_count": "bigint",
    },
    key=("delivery_day", "funding_entity", "region"),
    partitions=(BY_DELIVERY_MONTH,),
)
SPEND_SUBTOTALS = Table(
    "spend_subtotals",
    {
        "level": "int",
        "month_start": "date",
        **dict.fromkeys(LABELS, "string"),
        **MEASURE_COLUMNS,
        "ad_count": "bigint",
        "funder_count": "bigint",
    },
    key=("level", "month_start", *LABELS),
)

# Snapshots of the stored reports' inputs, used to detect changes during incremental updates.

FACT_SPANS = Table(
    "fact_spans",
    {
        "ad_id": "bigint",
        **LABELLED_FUNDER,
        "page_id": "string",
        "page_name": "string",
        "currency": "string",
        **dict.fromkeys(BOUNDS, "bigint"),
        "days_running": "bigint",
        "first_day": "date",
        "last_day": "date",
        "batch_id": "bigint",
        "creative_key": "binary",
        "snapshot_url": "string",
    },
    key=("ad_id",),
    partitions=(BY_POLL_RANGE,),
)
# Ads aggregated by funder, which is enough to apply the spend threshold and build the calendar.
FUNDER_SUMMARY = Table(
    "funder_summary",
    {
        "funding_entity": "string",
        "spend_upper": "bigint",
        **dict.fromkeys(("delivery_start_time", "delivery_stop_time"), "timestamp"),
    },
    key=("funding_entity",),
)
FACT_RATES = Table(
    "fact_rates",
    {"currency": "string", "rate_date": "date", "gbp_value": "double"},
    key=("currency", "rate_date"),
)

AD_TABLES = (ADS, AD_REGIONS, AD_DEMOGRAPHICS, AD_KEYWORDS, SIGHTING_LOG)
DIMENSIONS = (EXCHANGE_RATES, FUNDER_AFFILIATIONS)
STORE_TABLES = (*AD_TABLES, *DIMENSIONS, POLL_LOG, SEARCH_TERMS)
PUBLISHED_TABLES = (
    PUBLISHED_ADS,
    PUBLISHED_REGIONS,
    PUBLISHED_DEMOGRAPHICS,
    PUBLISHED_KEYWORDS,
    PUBLISHED_RATES,
    PUBLISHED_AFFILIATIONS,
    CALENDAR,
)
REPORT_TABLES = (
    DELIVERY_WINDOWS,
    DAILY_FACTS,
    DAILY_TOTALS,
    TOP_CREATIVES,
    DEMOGRAPHIC_FACTS,
)
MONTHLY_TABLES = (
    DAILY_FACTS,
    DAILY_TOTALS,
    TOP_CREATIVES,
    DEMOGRAPHIC_FACTS,
    REGION_TOTALS,
)
