"""Tests for poll ingestion, with hand-computed expected state after each poll."""

from __future__ import annotations

import json
import shutil

import pytest

from hustings import schemas
from hustings.config import Scope
from hustings.jobs import ingest
from hustings.jobs.setup import bootstrap_store, row_counts
from hustings.sources.archive import (
    select_rejected_records,
    read_ad_pages,
    read_sightings,
    parse_and_validate_entries,
)
from hustings.sources.warehouse import Warehouse
from tests.rows import (
    NOW,
    ad,
    entry,
    make_df,
    page,
    poll,
    ingest_pages,
    overwrite_tables,
    collect_sorted,
    unreadable,
)

X, Y, Z = 1, 2, 3
WALES = {"region": "Wales", "percentage": "0.4"}
ENGLAND = {"region": "England", "percentage": 0.6}
LATER_STOP = {"ad_delivery_stop_time": "2019-12-24T00:00:00+0000"}
MORE_SPEND = {"spend": {"lower_bound": "100", "upper_bound": 199}}
REORDERED = {"region_distribution": [ENGLAND, WALES]}

PAGES = [
    page(1, 0, [entry(X, region_distribution=[WALES, ENGLAND]), entry(Y), entry(Z)]),
    page(1, 1, [entry(X, region_distribution=[WALES, ENGLAND])], search_term="buses"),
    page(2, 0, [entry(X, region_distribution=[WALES, ENGLAND], **LATER_STOP)]),
    page(2, 1, [entry(Y, **MORE_SPEND), {"page_name": "No address"}]),
    page(3, 0, [entry(X, **REORDERED), entry(Z)]),
    page(3, 0, [entry(X, **REORDERED), entry(Z)]),
    page(4, 0, [entry(Y, ad_creative_body="New text")]),
    page(5, 0, [entry(X, **REORDERED, **MORE_SPEND)]),
    page(5, 1, [entry(X, **REORDERED, **MORE_SPEND, **LATER_STOP)]),
    page(6, 0, {"error": {"message": "Slow down"}}),
]
POLLS = [poll(1), poll(2), poll(3), poll(4, active_only=False), poll(5), poll(6)]
POLL_START_TIMES = {row["id"]: row["start_time"] for row in POLLS}

# Expected (id, active, became_inactive, batch_id) for each ad after each poll.
EXPECTED_ACTIVITY = {
    1: [(X, True, None, 1), (Y, True, None, 1), (Z, True, None, 1)],
    2: [(X, True, None, 2), (Y, True, None, 2), (Z, False, POLL_START_TIMES[2], 2)],
    3: [
        (X, True, None, 3),
        (Y, False, POLL_START_TIMES[3], 3),
        (Z, True, POLL_START_TIMES[2], 3),
    ],
    4: [(X, True, None, 3), (Y, None, None, 4), (Z, True, POLL_START_TIMES[2], 3)],
    5: [
        (X, True, None, 5),
        (Y, False, POLL_START_TIMES[5], 5),
        (Z, False, POLL_START_TIMES[5], 5),
    ],
    6: [
        (X, False, POLL_START_TIMES[6], 6),
        (Y, False, POLL_START_TIMES[5], 5),
        (Z, False, POLL_START_TIMES[5], 5),
    ],
}


def landed(spark, max_batch_id: int = 6, polls=POLLS):
    pages = (row for row in PAGES if row["batch_id"] <= max_batch_id)
    return make_df(spark, schemas.ARCHIVE_PAGES, pages), make_df(
        spark, schemas.POLL_BATCHES, polls
    )


def collect_activity(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted(
        warehouse.read(schemas.ADS), "id", "active", "became_inactive", "batch_id"
    )


def assert_same_store(warehouse: Warehouse, expected: Warehouse) -> None:
    for table in (*schemas.AD_TABLES, schemas.POLL_LOG, schemas.QUARANTINED_RESPONSES):
        assert collect_sorted(warehouse.read(table)) == collect_sorted(
            expected.read(table)
        )


def stop(*_):
    raise InterruptedError


@pytest.fixture(scope="module")
def all_at_once(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("store")))
    bootstrap_store(warehouse, *landed(spark), NOW)
    return warehouse


def test_incremental_ingestion_matches_full_load(spark, warehouse, all_at_once):
    for batch_id, expected in EXPECTED_ACTIVITY.items():
        warehouse = Warehouse(spark, warehouse.root)
        assert ingest.ingest_batch(warehouse, *landed(spark, batch_id)) == [batch_id]
        assert collect_activity(warehouse) == expected
    assert_same_store(warehouse, all_at_once)


def test_ad_reflects_latest_change_not_latest_sighting(all_at_once):
    stored_ad = all_at_once.read(schemas.ADS).filter(f"id = {X}").first()
    assert (stored_ad["spend_upper"], stored_ad["delivery_stop_time"]) == (199, None)
    assert stored_ad["capture_date_time"] == page(5, 0, None)["captured_at"]


def test_details_update_with_ad_but_keywords_keep_first_batch_id(all_at_once):
    regions = collect_sorted(all_at_once.read(schemas.AD_REGIONS))
    assert regions == [(X, 0, "England", 0.6, 5, False), (X, 1, "Wales", 0.4, 5, False)]
    keywords = collect_sorted(
        all_at_once.read(schemas.AD_KEYWORDS), "ad_id", "keyword", "batch_id"
    )
    assert keywords == [(X, "buses", 1), (X, "vote", 1), (Y, "vote", 1), (Z, "vote", 1)]


def test_invalid_records_are_quarantined_with_raw_body(all_at_once):
    quarantined = collect_sorted(
        all_at_once.read(schemas.QUARANTINED_RESPONSES), "reason", "list_pos", "body"
    )
    assert quarantined == [
        ("error_response", None, PAGES[-1]["body"]),
        ("no_ad_id", 1, PAGES[3]["body"]),
    ]


def test_bootstrap_is_idempotent(spark, all_at_once):
    before = collect_sorted(row_counts(all_at_once, schemas.STORE_TABLES))
    bootstrap_store(all_at_once, *landed(spark), NOW)
    assert collect_sorted(row_counts(all_at_once, schemas.STORE_TABLES)) == before
    assert all(map(all_at_once.has, schemas.REPORT_TABLES))


def test_rejected_records_include_body_once_per_page(spark):
    invalid_page = page(1, 0, [entry(X), *[{"page_name": "No address"}] * 500])
    rejected_df = select_rejected_records(
        parse_and_validate_entries(
            make_df(spark, schemas.ARCHIVE_PAGES, [invalid_page] * 2)
        )
    )
    expected = [
        (1, invalid_page["body"]),
        *((list_pos, None) for list_pos in range(2, 501)),
    ]
    assert collect_sorted(rejected_df, "list_pos", "body") == expected


def test_open_poll_deactivates_ads_only_after_closing(warehouse):
    initial_pages = [page(1, 0, [entry(X), entry(Y)]), page(2, 0, [entry(X)])]
    assert ingest_pages(
        warehouse, initial_pages, [poll(1), poll(2, end_time=None)]
    ) == [1, 2]
    assert collect_sorted(ingest.poll_summary(warehouse)) == [
        (1, "closed", 1, 2, 2, 0, 0, 0, 2),
        (2, "open", 1, 1, 0, 0, 0, 0, 0),
    ]
    assert ingest_pages(warehouse, [page(2, 1, [entry(Z)])], [poll(2)]) == [1, 2]
    assert collect_activity(warehouse) == [
        (X, True, None, 2),
        (Y, False, POLL_START_TIMES[2], 2),
        (Z, True, None, 2),
    ]
    assert collect_sorted(ingest.poll_summary(warehouse))[1] == (
        2,
        "closed",
        2,
        2,
        3,
        1,
        0,
        0,
        1,
    )
    assert (
        ingest_pages(warehouse, initial_pages, [poll(1), poll(2, end_time=None)]) == []
    )


def test_late_responses_replay_from_latest_preceding_restore_point(
    warehouse, all_at_once, monkeypatch
):
    monkeypatch.setattr(ingest, "RECENT_RESTORE_POINTS", 1)
    very_late_page, late_page = PAGES[3], PAGES[7]
    for batch_ids in ([1], [2, 3, 4], [5, 6]):
        batch_pages = [row for row in PAGES if row["batch_id"] in batch_ids]
        on_time_pages = [
            row for row in batch_pages if row not in (very_late_page, late_page)
        ]
        assert ingest_pages(warehouse, on_time_pages, POLLS) == batch_ids
    for folder in warehouse.unused_folders():
        shutil.rmtree(folder)
    before = collect_activity(warehouse)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "new_keywords", stop)
        ingest_pages(warehouse, [late_page], POLLS)
    assert collect_activity(warehouse) == before
    assert ingest_pages(warehouse, [late_page], POLLS) == [5, 6]
    assert ingest_pages(warehouse, PAGES, []) == [1, 2, 3, 4, 5, 6]
    assert_same_store(warehouse, all_at_once)


def test_ingest_reads_received_data_only_for_polls_being_applied(warehouse):
    ingest_pages(warehouse, PAGES[:4], POLLS)
    tables = (schemas.RECEIVED_ENTRIES, schemas.RESPONSE_LEDGER, schemas.SIGHTING_LOG)
    on_time_page = page(40, 0, [entry(X)])
    late_page = page(40, 1, [entry(Z)])
    with unreadable(folder for table in tables for folder in warehouse.folders(table)):
        assert ingest_pages(warehouse, [on_time_page], [poll(40)]) == [40]
        assert ingest_pages(warehouse, [on_time_page, late_page], []) == [40]
    assert collect_sorted(warehouse.read(schemas.ADS), "id", "active") == [
        (X, True),
        (Y, False),
        (Z, True),
    ]
    assert warehouse.read(schemas.RESPONSE_LEDGER).count() == 6


def test_stored_ad_text_is_read_only_on_first_run(warehouse):
    ad_fields = {"ad_creative_body": "Text", **REORDERED}
    overwrite_tables(warehouse, {schemas.ADS: [ad(X), ad(Y), ad(Z)]})
    ingest_pages(warehouse, [page(40, 0, [entry(X, **ad_fields)])], [poll(40)])
    later_page = page(41, 0, [entry(X, **ad_fields), entry(Y), entry(Z, **MORE_SPEND)])
    with unreadable(warehouse.folders(schemas.ADS)):
        assert ingest_pages(warehouse, [later_page], [poll(41)]) == [41]
    capture_times = [
        page(40, 0, None)["captured_at"],
        ad(Y)["capture_date_time"],
        later_page["captured_at"],
    ]
    actual = collect_sorted(warehouse.read(schemas.ADS), "id", "capture_date_time")
    assert actual == list(zip((X, Y, Z), capture_times))


def test_ingest_reads_audience_partitions_only_for_changed_ads(warehouse):
    # Y has region rows from two polls; Z has an orphaned row with no matching ad.
    rows = [(X, 0, 1), (Y, 0, 40), (Y, 1, 70), (Z, 0, 100)]
    region_fields = {"region": "Wales", "percentage": 0.4, "uploaded": True}
    regions = [
        dict(zip(("ad_id", "list_pos", "batch_id"), row)) | region_fields
        for row in rows
    ]
    overwrite_tables(
        warehouse, {schemas.ADS: [ad(X), ad(Y)], schemas.AD_REGIONS: regions}
    )
    unchanged_entry = entry(X, region_distribution=[WALES])
    ingest_pages(
        warehouse, [page(130, 0, [unchanged_entry, entry(4, **REORDERED)])], [poll(130)]
    )
    later_page = page(
        160, 0, [unchanged_entry, entry(Y, **REORDERED), entry(Z), entry(4)]
    )
    folders = warehouse.folders(schemas.AD_REGIONS)
    with unreadable(path for path in folders if path.endswith("poll_range=0")):
        ingest_pages(warehouse, [later_page], [poll(160)])
    actual = collect_sorted(
        warehouse.read(schemas.AD_REGIONS), "ad_id", "region", "batch_id"
    )
    assert actual == [(X, "Wales", 1), (Y, "England", 160), (Y, "Wales", 160)]
    assert collect_sorted(warehouse.read(schemas.ADS), "id") == [(X,), (Y,), (Z,), (4,)]


def test_poll_closing_out_of_order_does_not_overwrite_newer_polls(
    warehouse, all_at_once
):
    initial_polls = [poll(1, end_time=None), *POLLS[1:]]
    assert ingest_pages(warehouse, PAGES, initial_polls, finished_only=True) == [
        2,
        3,
        4,
        5,
        6,
    ]
    assert ingest_pages(warehouse, PAGES, POLLS[:1], finished_only=True) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert_same_store(warehouse, all_at_once)


def test_out_of_scope_sightings_are_ignored(warehouse):
    pages = [
        page(1, 0, [entry(X), entry(Y, publisher_platforms=["ELSEWHERE"])]),
        page(2, 0, [entry(X, **MORE_SPEND)], country="IE"),
        page(2, 1, [entry(Z)], search_term="not set up"),
    ]
    assert ingest_pages(warehouse, pages, POLLS, scope=Scope()) == [1, 2]
    assert collect_activity(warehouse) == [(X, False, POLL_START_TIMES[2], 2)]
    assert collect_sorted(warehouse.read(schemas.SIGHTING_LOG)) == [(1, X)]


def test_guard_incomplete_prevents_failed_poll_from_deactivating_ads(spark, warehouse):
    ingest.ingest_batch(warehouse, *landed(spark), guard_incomplete=True)
    assert collect_activity(warehouse) == EXPECTED_ACTIVITY[5]


def test_finished_only_defers_open_poll_until_closed(spark, warehouse):
    open_poll_inputs = landed(spark, 1, [poll(1, end_time=None)])
    assert ingest.ingest_batch(warehouse, *open_poll_inputs, finished_only=True) == []
    assert ingest.ingest_batch(warehouse, *landed(spark, 1), finished_only=True) == [1]


def test_restart_after_failure_applies_each_poll_exactly_once(
    spark, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "explode_demographics", stop)
        ingest.ingest_batch(warehouse, *landed(spark, 2))
    restarted = Warehouse(spark, warehouse.root)
    assert ingest.ingest_batch(restarted, *landed(spark, 2)) == [1, 2]
    assert collect_activity(restarted) == EXPECTED_ACTIVITY[2]
    assert restarted.read(schemas.SIGHTING_LOG).count() == 6


def test_ingest_does_not_duplicate_previously_logged_sightings(spark, warehouse):
    assert ingest.log_sightings(warehouse, *landed(spark, 1)) == 7
    assert ingest.log_sightings(warehouse, *landed(spark, 1, polls=[])) == 1
    ingest.ingest_batch(warehouse, *landed(spark, 2))
    assert warehouse.read(schemas.SIGHTING_LOG).count() == 6


def test_reads_responses_from_json_lines(spark, tmp_path):
    lines = (
        json.dumps(row, default=lambda timestamp: f"{timestamp.isoformat()}Z")
        for row in PAGES
    )
    (tmp_path / "pages.json").write_text("\n".join(lines))
    sightings_df = read_sightings(read_ad_pages(spark, str(tmp_path)))
    columns = ("response_id", "list_pos", "captured_at", "id", "spend_upper")
    assert collect_sorted(sightings_df, *columns) == collect_sorted(
        read_sightings(landed(spark)[0]), *columns
    )
