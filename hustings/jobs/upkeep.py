"""Job that incrementally syncs the reports with the store, processing only what changed."""

from __future__ import annotations

import hashlib
from datetime import datetime

from hustings import schemas
from hustings.config import ReportRules
from hustings.jobs import reports
from hustings.jobs.ingest import changed_ads
from hustings.operators.incremental import ads_to_restate, funder_summary
from hustings.sources.scratch import Scratch
from hustings.sources.warehouse import Warehouse

_REPORT_SYNC_KEY = "reports_follow_store"


def follow_store(warehouse: Warehouse, rules: ReportRules, now: datetime) -> None:
    """Sync the four report tables with the stored ads, rates and labels.

    If the only changes since the last sync came from polls, the update starts from the ads they
    changed. After any other change, such as a new reporting date, all spans are compared with the
    stored ones. A full build runs only if the reports do not exist yet.
    """
    checkpoint = warehouse.mark(_REPORT_SYNC_KEY, {})
    fingerprint_matches = checkpoint.get("basis") == _fingerprint_report_inputs(
        warehouse, rules
    )
    if fingerprint_matches and checkpoint["state"] == _digest(
        warehouse.folders(schemas.AD_STATE)
    ):
        return
    inputs = reports.report_inputs(warehouse, schemas.ADS, *schemas.DIMENSIONS)
    with Scratch(warehouse.spark, "upkeep") as scratch:
        summary = scratch.keep(funder_summary(inputs.ads))
        if fingerprint_matches:
            changed_ids = changed_ads(warehouse, since=checkpoint["commit"])
            previous_summary = warehouse.read(schemas.FUNDER_SUMMARY)
            stale_ids = ads_to_restate(
                inputs.ads, changed_ids, previous_summary, summary, rules
            )
            reports.restate_ads(warehouse, inputs, stale_ids, summary, rules, now)
        elif warehouse.has(schemas.DAILY_TOTALS):
            reports.incremental_facts(warehouse, inputs, rules, now)
        else:
            reports.refresh_reports(warehouse, inputs, rules, now)
        new_checkpoint = {
            "commit": warehouse.commit_number,
            "basis": _fingerprint_report_inputs(warehouse, rules),
            "state": _digest(warehouse.folders(schemas.AD_STATE)),
        }
        with warehouse.transaction() as txn:
            txn.overwrite(schemas.FUNDER_SUMMARY, summary)
            txn.set_mark(_REPORT_SYNC_KEY, new_checkpoint)


def _fingerprint_report_inputs(warehouse: Warehouse, rules: ReportRules) -> str:
    """Hash the report dependencies that polls do not modify.

    Polls only append to the ads table, so only its first folder is included.
    """
    tables = (*schemas.DIMENSIONS, schemas.FACT_SPANS)
    return _digest(
        [rules, warehouse.folders(schemas.ADS)[:1], *map(warehouse.folders, tables)]
    )


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()
