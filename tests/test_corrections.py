"""Tests that late responses and poll end times propagate to published tables and reports."""

from __future__ import annotations

from random import Random

import pytest

from hustings import schemas
from hustings.config import ReportRules, Scope
from hustings.jobs.cycle import run_cycle
from hustings.jobs.publish import (
    DETAILS,
    publish_batch,
    publish_details,
    published_summary,
)
from hustings.jobs.setup import adopt_tables
from hustings.plans.statements import statement
from hustings.sources.ad_state import drop_old_versions
from hustings.sources.tables import TableFolder
from tests.rows import (
    NOW,
    ad,
    day,
    entry,
    page,
    poll,
    ingest_pages,
    overwrite_tables,
    collect_sorted,
    write_tables,
)

RULES = ReportRules(as_of=day("12-12"))


def test_late_poll_end_reallocates_spend_to_actual_delivery_days(
    spark, warehouse, tmp_path
):
    def run_with_polls(name: str, polls: list[dict]) -> list[tuple]:
        pages = [page(2, 0, []), page(5, 0, [])]
        tables = {schemas.ARCHIVE_PAGES: pages, schemas.POLL_BATCHES: polls}
        landing_tables = TableFolder(spark, write_tables(tmp_path / name, tables))
        return collect_sorted(
            run_cycle(warehouse, landing_tables, RULES, NOW),
            "delivery_day",
            "spend_gbp_mid",
        )

    overwrite_tables(
        warehouse, {schemas.ADS: [ad(1, "12-01", spend_upper=1200, active=True)]}
    )
    initial_polls = [poll(2, end_time=None), poll(5)]
    assert run_with_polls("first", initial_polls) == [
        (day(f"12-0{n}"), 200) for n in range(1, 7)
    ]
    assert run_with_polls("second", [poll(2), poll(5)]) == [
        (day(f"12-0{n}"), 400) for n in range(1, 4)
    ]
    summary = collect_sorted(
        published_summary(warehouse), "id", "batch_id", "fact_days", "spend_gbp_mid"
    )
    assert summary == [(1, 2, 3, 1200)]


def test_correction_restores_published_row_superseded_by_stale_row(warehouse):
    external_ads = [
        ad(1, batch_id=3, page_name="theirs"),
        ad(1, batch_id=1, page_name="older"),
    ]
    overwrite_tables(
        warehouse,
        {schemas.ADS: [ad(1, page_name="ours")], schemas.PUBLISHED_ADS: external_ads},
    )
    ingest_pages(
        warehouse, [page(2, 0, []), page(5, 0, [])], [poll(2, end_time=None), poll(5)]
    )
    assert collect_sorted(publish_batch(warehouse, RULES), "batch_id", "page_name") == [
        (5, "ours")
    ]
    drop_old_versions(warehouse, schemas.PUBLISHED_ADS)
    ingest_pages(warehouse, [], [poll(2)])
    assert collect_sorted(publish_batch(warehouse, RULES), "batch_id", "page_name") == [
        (3, "theirs")
    ]


def test_late_error_response_reverts_deactivation_of_published_ads(warehouse):
    published_ad = ad(1)
    pending_ad = ad(2, uploaded=False)
    missing_ad = ad(3)
    tables = {
        schemas.ADS: [published_ad, pending_ad, missing_ad],
        schemas.PUBLISHED_ADS: [published_ad],
    }
    overwrite_tables(warehouse, tables)
    before = collect_sorted(publish_batch(warehouse, RULES))
    ingest_pages(warehouse, [page(2, 0, [])], [poll(2)], guard_incomplete=True)
    assert collect_sorted(publish_batch(warehouse, RULES), "active") == [(False,)] * 3
    ingest_pages(warehouse, [page(2, 1, {"error": {"message": "Slow down"}})], [])
    assert collect_sorted(publish_batch(warehouse, RULES)) == before


def test_poll_retains_settings_from_first_ingestion(warehouse):
    initial_pages = [
        page(1, 0, [entry(1)]),
        page(1, 1, [entry(2)], ad_status="ALL"),
        page(1, 2, ""),
    ]
    overwrite_tables(warehouse, {schemas.ADS: [ad(9, batch_id=0)]})
    ingest_pages(warehouse, initial_pages, [poll(1)])
    later_pages = [
        page(1, 3, [entry(3)], country="IE"),
        page(2, 0, [entry(4)]),
        page(2, 1, [entry(5)], country="IE"),
    ]
    ingest_pages(
        warehouse,
        later_pages,
        [poll(2, end_time=None)],
        scope=Scope(),
        guard_incomplete=True,
    )
    poll_with_new_terms = poll(2, end_time=None, search_terms=["buses"])
    assert ingest_pages(
        warehouse, [page(2, 2, [entry(6)], country="IE")], [poll_with_new_terms]
    ) == [1, 2]
    expected = [(1, True), (2, True), (3, True), (4, None), (9, False)]
    assert collect_sorted(warehouse.read(schemas.ADS), "id", "active") == expected
    assert collect_sorted(warehouse.read(schemas.SIGHTING_LOG)) == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 4),
    ]
