"""Jobs that build and incrementally update the dashboard tables."""

from __future__ import annotations

import logging
import math
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings import schemas
from hustings.config import ReportRules
from hustings.operators import incremental
from hustings.operators.delivery import delivery_window
from hustings.operators.facts import reported_spans, prorate_daily
from hustings.operators.quality import (
    check_unique,
    key_multiplicity,
    require_no_violations,
)
from hustings.operators.reports import (
    add_creative_key,
    high_spend_creatives,
    daily_totals,
    to_creative_report_rows,
    top_creatives,
    with_creative_key,
)
from hustings.sources.scratch import Scratch
from hustings.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

# Target number of ads per fact table bucket on a full rebuild. One task writes each bucket.
ADS_PER_BUCKET = 1_000_000

_FACT_BUCKETS = "fact_buckets"
_REFRESHED_AT = "facts_refreshed_at"


class ReportInputs(NamedTuple):
    """The three tables that every spend report is computed from."""

    ads: DataFrame
    rates: DataFrame
    labels: DataFrame


def report_inputs(
    warehouse: Warehouse,
    ads: schemas.Table,
    rates: schemas.Table,
    labels: schemas.Table,
) -> ReportInputs:
    """Read the three report input tables, hashing ad text into a creative key at scan time."""
    keyed_ads = warehouse.read(ads, derive=add_creative_key)
    return ReportInputs(keyed_ads, warehouse.read(rates), warehouse.read(labels))


def published_inputs(warehouse: Warehouse) -> ReportInputs:
    """Read the report inputs from the published tables."""
    tables = (
        schemas.PUBLISHED_ADS,
        schemas.PUBLISHED_RATES,
        schemas.PUBLISHED_AFFILIATIONS,
    )
    return report_inputs(warehouse, *tables)


def add_audit_columns(facts: DataFrame, now: datetime) -> DataFrame:
    """Add the load timestamp to the facts. Each fact keeps the ``batch_id`` of its ad."""
    return facts.withColumn("added_date_time", F.lit(now))


def creative_totals(inputs: ReportInputs, rules: ReportRules) -> DataFrame:
    """Compute only the top creatives report, without writing any table."""
    spans = reported_spans(with_creative_key(inputs.ads), inputs.labels, rules)
    return _build_totals(spans, inputs, rules)[schemas.TOP_CREATIVES]


def refresh_reports(
    warehouse: Warehouse, inputs: ReportInputs, rules: ReportRules, now: datetime
) -> DataFrame:
    """Atomically rebuild the delivery, fact, totals and creatives tables; return the totals.

    The reported spans are computed once and prorated by day to build the last three tables.
    """
    ad_count = _count_unique_ads(inputs.ads)
    with warehouse.transaction() as txn:
        _record_fact_inputs(txn, inputs, rules, with_creatives=True)
        txn.overwrite(
            schemas.DELIVERY_WINDOWS, delivery_window(inputs.ads, rules.as_of)
        )
        spans = txn.read(schemas.FACT_SPANS)
        for table, df in _build_totals(spans, inputs, rules).items():
            txn.overwrite(table, df)
        _overwrite_facts(txn, spans, ad_count, inputs.rates, rules, now)
    return warehouse.read(schemas.DAILY_TOTALS)


def rebuild_facts(
    warehouse: Warehouse, inputs: ReportInputs, rules: ReportRules, now: datetime
) -> DataFrame:
    """Rebuild and return the daily fact table. Other reports are rebuilt only if they exist."""
    if warehouse.has(schemas.DAILY_TOTALS):
        refresh_reports(warehouse, inputs, rules, now)
        return warehouse.read(schemas.DAILY_FACTS)
    with warehouse.transaction() as txn:
        _record_fact_inputs(txn, inputs, rules, with_creatives=False)
        ad_count = _count_unique_ads(inputs.ads)
        spans = txn.read(schemas.FACT_SPANS)
        _overwrite_facts(txn, spans, ad_count, inputs.rates, rules, now)
    return warehouse.read(schemas.DAILY_FACTS)


def incremental_facts(
    warehouse: Warehouse, inputs: ReportInputs, rules: ReportRules, now: datetime
) -> DataFrame:
    """Recompute only the ads with stale facts and return the full fact table.

    The result matches :func:`rebuild_facts`, except that facts of unaffected ads keep their load
    timestamp. The stored spans identify the months and buckets containing stale facts, and only
    those partitions are read. Totals and creatives are recomputed in the same commit, for the
    funders and days of the ads whose metrics changed.
    """
    refreshed_at = warehouse.mark(_REFRESHED_AT) or last_refresh(warehouse)
    logger.info("the facts were last refreshed at %s", refreshed_at)
    if warehouse.mark(_FACT_BUCKETS) is None:
        return rebuild_facts(warehouse, inputs, rules, now)
    has_totals = warehouse.has(schemas.DAILY_TOTALS)
    with Scratch(warehouse.spark, "restate") as scratch, warehouse.transaction() as txn:
        _record_fact_inputs(txn, inputs, rules, with_creatives=has_totals)
        _count_unique_ads(inputs.ads)
        if has_totals:
            txn.overwrite(
                schemas.DELIVERY_WINDOWS, delivery_window(inputs.ads, rules.as_of)
            )
        spans = warehouse.read(schemas.FACT_SPANS), txn.read(schemas.FACT_SPANS)
        rates = warehouse.read(schemas.FACT_RATES), inputs.rates
        affected = incremental.affected_ads(*spans, *rates, rules.base_currency)
        _restate(warehouse, txn, scratch, scratch.keep(affected), inputs, rules, now)
    return warehouse.read(schemas.DAILY_FACTS)


def restate_ads(
    warehouse: Warehouse,
    inputs: ReportInputs,
    ids: DataFrame,
    summary: DataFrame,
    rules: ReportRules,
    now: datetime,
) -> None:
    """Update all four reports for the ads in ``ids``, assuming all other rows are up to date.

    Unlike :func:`incremental_facts`, this hashes text and computes windows and spans only for these
    ads. ``summary`` is the per-funder summary of all ads.
    """
    with Scratch(warehouse.spark, "restate") as scratch, warehouse.transaction() as txn:
        ids = scratch.keep(ids.selectExpr("id AS ad_id"))
        ads = scratch.keep(with_creative_key(_filter_ads_by_id(inputs.ads, ids)))
        spans = reported_spans(ads, inputs.labels, rules, all_ads=summary)
        updates = {
            schemas.FACT_SPANS: scratch.keep(spans.select(*schemas.FACT_SPANS.columns)),
            schemas.DELIVERY_WINDOWS: delivery_window(ads, rules.as_of),
        }
        stale = {
            table: warehouse.read(table).join(ids, "ad_id", "left_semi")
            for table in updates
        }
        for table, df in updates.items():
            txn.rewrite(table, stale[table], partial(_replace_ads, ids=ids, fresh=df))
        affected = incremental.ads_with_changed_spans(
            stale[schemas.FACT_SPANS], updates[schemas.FACT_SPANS]
        )
        _restate(warehouse, txn, scratch, scratch.keep(affected), inputs, rules, now)


def last_refresh(warehouse: Warehouse) -> datetime:
    """Return the latest load timestamp of the fact table, in UTC."""
    watermark = incremental.refresh_watermark(warehouse.read(schemas.DAILY_FACTS))
    return watermark.first()["last_refresh"].astimezone(UTC)


def _count_unique_ads(ads: DataFrame) -> int:
    """Return the number of ads, raising an error if any id is duplicated."""
    counts_by_multiplicity = dict(key_multiplicity(ads, "id").collect())
    if set(counts_by_multiplicity) - {1}:
        duplicates = check_unique(ads.select("id", "batch_id"), "id")
        require_no_violations(duplicates, "ads occur twice and would be counted twice")
    return counts_by_multiplicity.get(1, 0)


def _record_fact_inputs(
    txn: Transaction, inputs: ReportInputs, rules: ReportRules, with_creatives: bool
) -> None:
    """Persist the spans and rates. Ad text is read only if the creatives table needs it."""
    null_cols = dict.fromkeys(("creative_key", "snapshot_url"), F.lit(None))
    ads = (
        with_creative_key(inputs.ads)
        if with_creatives
        else inputs.ads.withColumns(null_cols)
    )
    txn.overwrite(schemas.FACT_SPANS, reported_spans(ads, inputs.labels, rules))
    txn.overwrite(schemas.FACT_RATES, inputs.rates)


def _build_totals(
    spans: DataFrame, inputs: ReportInputs, rules: ReportRules
) -> dict[schemas.Table, DataFrame]:
    facts = prorate_daily(spans, inputs.rates, rules)
    return {
        schemas.TOP_CREATIVES: top_creatives(
            facts, inputs.ads, rules.creative_threshold
        ),
        schemas.DAILY_TOTALS: daily_totals(facts),
    }


def _filter_ads_by_id(ads: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the ads whose id appears as an ``ad_id`` in the materialized ``rows``.

    If ``rows`` is small, the filter is pushed down to the scan.
    """
    return ads.join(rows.selectExpr("ad_id AS id"), "id", "left_semi")


def _build_facts(
    spans: DataFrame,
    num_buckets: int,
    rates: DataFrame,
    rules: ReportRules,
    now: datetime,
) -> DataFrame:
    """Prorate spans into daily facts, repartitioning by bucket first to get one file per folder."""
    facts = prorate_daily(spans.repartition(num_buckets, "ad_id"), rates, rules)
    return add_audit_columns(facts, now).select(*schemas.DAILY_FACTS.columns)


def _overwrite_facts(
    txn: Transaction,
    spans: DataFrame,
    ad_count: int,
    rates: DataFrame,
    rules: ReportRules,
    now: datetime,
) -> None:
    num_buckets = max(math.ceil(ad_count / ADS_PER_BUCKET), schemas.FEWEST_AD_BUCKETS)
    txn.set_mark(_FACT_BUCKETS, num_buckets)
    txn.set_mark(_REFRESHED_AT, now.isoformat())
    txn.overwrite(
        schemas.daily_facts_table(num_buckets),
        _build_facts(spans, num_buckets, rates, rules, now),
    )


def _restate(
    warehouse: Warehouse,
    txn: Transaction,
    scratch: Scratch,
    affected: DataFrame,
    inputs: ReportInputs,
    rules: ReportRules,
    now: datetime,
) -> None:
    """Recompute facts and any totals for the ``affected`` ads from the spans written in ``txn``."""
    spans = txn.read(schemas.FACT_SPANS)
    num_buckets = warehouse.mark(_FACT_BUCKETS)
    old_spans = warehouse.scan(schemas.FACT_SPANS).join(affected, "ad_id")
    new_spans = spans.join(affected, "ad_id")
    facts = _build_facts(new_spans, num_buckets, inputs.rates, rules, now)
    txn.set_mark(_REFRESHED_AT, now.isoformat())
    txn.rewrite(
        schemas.daily_facts_table(num_buckets),
        affected=incremental.explode_months(old_spans),
        update=partial(_replace_ads, ids=affected, fresh=facts),
    )
    if warehouse.has(schemas.DAILY_TOTALS):
        changed_spans = old_spans.unionByName(new_spans).filter("moves_totals")
        _restate_totals(txn, scratch, changed_spans, inputs, rules)


def _restate_totals(
    txn: Transaction,
    scratch: Scratch,
    changed_spans: DataFrame,
    inputs: ReportInputs,
    rules: ReportRules,
) -> None:
    """Re-aggregate the funders and days in ``changed_spans``; read text only for top creatives."""
    periods = scratch.keep(incremental.funder_periods(changed_spans))
    if periods.isEmpty():
        return

    def rewrite_periods(table: schemas.Table, rows: DataFrame) -> None:
        replace_rows = partial(_replace_periods, periods=periods, fresh=rows)
        txn.rewrite(table, incremental.explode_months(periods), replace_rows)

    spans = incremental.clip_to_periods(txn.read(schemas.FACT_SPANS), periods)
    facts = prorate_daily(spans, inputs.rates, rules)
    rewrite_periods(schemas.DAILY_TOTALS, daily_totals(facts))
    high_spend = scratch.keep(high_spend_creatives(facts, rules.creative_threshold))
    rewrite_periods(
        schemas.TOP_CREATIVES,
        to_creative_report_rows(high_spend, _filter_ads_by_id(inputs.ads, high_spend)),
    )


def _replace_ads(rows: DataFrame, ids: DataFrame, fresh: DataFrame) -> DataFrame:
    return incremental.invalidate_facts(rows, ids).unionByName(fresh)


def _replace_periods(
    rows: DataFrame, periods: DataFrame, fresh: DataFrame
) -> DataFrame:
    return incremental.exclude_periods(rows, periods).unionByName(fresh)
