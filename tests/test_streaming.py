"""Tests that streaming output is independent of input batching and idempotent on replay."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hustings import schemas
from hustings.jobs.reports import refresh_reports, report_inputs
from hustings.jobs.setup import adopt_tables
from hustings.plans.inputs import RULES, Inputs
from hustings.plans.statements import statement
from hustings.sources.warehouse import Warehouse
from hustings.streaming import inbox, polls, responses, uploads
from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    NOW,
    ad,
    arrow_table,
    write_to_inbox,
    entry,
    make_df,
    page,
    poll,
    overwrite_tables,
    collect_sorted,
    unreadable,
    write_tables,
)

TABLES = generate_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("streamed"), TABLES)


@pytest.fixture
def run_stream(warehouse, data_dir, tmp_path, monkeypatch) -> Callable:
    """Return a runner that restarts a job per batch and compares its output with reference SQL.

    The second batch fails after the commit but before the checkpoint, forcing a replay.
    """

    def process_with_failure(stream, store, name, process_batch):
        def process_batch_then_fail(batch):
            process_batch(batch)
            raise InterruptedError("stopped before the progress was saved")

        inbox.drain(stream, store, name, process_batch_then_fail)

    def run(
        job: Callable, source: schemas.Table, batches: Iterable, target, query_name
    ) -> None:
        def reopen_warehouse() -> Warehouse:
            return Warehouse(warehouse.spark, warehouse.root)

        for batch_index, rows in enumerate(batches):
            inbox_dir = write_to_inbox(tmp_path / "inbox", source, rows)
            if batch_index == 1:
                with monkeypatch.context() as patch:
                    for module in (polls, responses, uploads):
                        patch.setattr(module, "drain", process_with_failure)
                    with pytest.raises(
                        StreamingQueryException, match="before the progress"
                    ):
                        job(reopen_warehouse(), inbox_dir)
            job(reopen_warehouse(), inbox_dir)
        rows = run_sql(data_dir, statement(query_name))
        assert rows.num_rows > 0
        assert_same_rows(
            reopen_warehouse().read(target).select(rows.column_names), rows
        )

    return run


def complete_poll_batches() -> list[list[dict]]:
    """Return two batches of complete polls; the second duplicates some responses from the first."""
    pages = TABLES[schemas.ARCHIVE_PAGES]
    first_batch = [row for row in pages if row["batch_id"] < 38]
    return [
        first_batch,
        [row for row in pages if row["batch_id"] >= 38] + first_batch[:5],
    ]


def shuffled_uploads() -> list[list[dict]]:
    rows = TABLES[schemas.PUBLISHED_ADS]
    rows = Random(3).sample(rows, len(rows))
    return [rows[:70], rows[60:130], rows[120:]]


def test_stream_polls_handles_out_of_order_completion(
    spark, warehouse, data_dir, run_stream
):
    inputs = Inputs(spark, data_dir)
    initial_tables = [*schemas.AD_TABLES, *schemas.DIMENSIONS]
    adopt_tables(warehouse, inputs, initial_tables)
    records = TABLES[schemas.POLL_BATCHES]
    run_stream(
        lambda store, inbox_dir: polls.stream_polls(store, inbox_dir, inputs, RULES),
        schemas.POLL_BATCHES,
        [records[:-6] + records[-4:-2], records[-6:-4], records[-2:]],
        schemas.DAILY_TOTALS,
        "stream_polls",
    )


def test_micro_batch_reads_only_its_polls_and_restates_affected_ads(
    spark, warehouse, tmp_path
):
    def make_entry(ad_id: int, funder: str, spend: int, stop: str = "12-03") -> dict:
        times = {"ad_delivery_start_time": "11-28", "ad_delivery_stop_time": stop}
        times = {
            name: f"2019-{month_day}T12:00:00+0000" for name, month_day in times.items()
        }
        return entry(
            ad_id, funding_entity=funder, spend={"upper_bound": spend}, **times
        )

    ads = [
        ad(1, "11-28", "12-03", funding_entity="Large", spend_upper=20_000),
        ad(2, "10-30", "11-29", funding_entity="Large", spend_upper=20_000),
        ad(3, "11-28", "12-03", funding_entity="Small", spend_upper=9_000),
        ad(4, "12-01", None, spend_upper=500),
        ad(5, "09-01", "09-02", spend_upper=500),
    ]
    # Batch ID -> (entries returned by the poll, IDs of ads whose facts should be restated).
    poll_cases = {
        40: (
            [make_entry(1, "Large", 30_000), make_entry(6, "Small", 2_000)],
            {1, 3, 6},
        ),
        41: ([make_entry(6, "Small", 10, stop="12-08")], {1, 4}),
    }
    overwrite_tables(warehouse, {schemas.ADS: ads})
    pages = [
        page(batch_id, 0, entries) for batch_id, (entries, _) in poll_cases.items()
    ]
    landing_dir = tmp_path / "landed" / "archive_pages.parquet"
    make_df(spark, schemas.ARCHIVE_PAGES, pages).write.parquet(
        str(landing_dir), partitionBy="batch_id"
    )
    inbox_dir = write_to_inbox(tmp_path / "inbox", schemas.POLL_BATCHES, [])
    polls.stream_polls(warehouse, inbox_dir, Inputs(spark, landing_dir.parent), RULES)
    for batch_id, (_, expected_ids) in poll_cases.items():
        record = poll(batch_id, active_only=False)
        start_time = datetime.now(UTC)
        inbox_dir = write_to_inbox(tmp_path / "inbox", schemas.POLL_BATCHES, [record])
        report_dirs = [
            path
            for table in schemas.MONTHLY_TABLES
            for path in warehouse.folders(table)
        ]
        other_poll_dirs = [
            landing_dir / f"batch_id={other_id}"
            for other_id in poll_cases
            if other_id != batch_id
        ]
        with unreadable(
            [*other_poll_dirs, *(path for path in report_dirs if "=2019-09-01" in path)]
        ):
            polls.stream_polls(
                warehouse, inbox_dir, Inputs(spark, landing_dir.parent), RULES
            )
        facts = warehouse.read(schemas.DAILY_FACTS)
        restated = facts.filter(facts["added_date_time"] >= start_time).collect()
        assert {row["ad_id"] for row in restated} == expected_ids
    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "rebuilt"))
    refresh_reports(
        rebuilt_warehouse,
        report_inputs(warehouse, schemas.ADS, *schemas.DIMENSIONS),
        RULES,
        NOW,
    )
    for table in (*schemas.REPORT_TABLES, schemas.FACT_SPANS):
        dfs = (
            store.read(table).drop("added_date_time")
            for store in (warehouse, rebuilt_warehouse)
        )
        assert_same_rows(*dfs)


def test_late_responses_for_finished_polls_are_ingested_without_new_poll_record(
    spark, warehouse, tmp_path, monkeypatch
):
    def write_and_ingest(file_stem: str, pages: list[dict]) -> list[tuple]:
        pq.write_table(
            arrow_table(schemas.ARCHIVE_PAGES, pages),
            landing_dir / f"{file_stem}.parquet",
        )
        polls.stream_polls(
            warehouse, inbox_dir, Inputs(spark, landing_dir.parent), RULES
        )
        return collect_sorted(warehouse.read(schemas.SIGHTING_LOG))

    monkeypatch.setattr(polls, "follow_store", lambda *_: None)
    landing_dir = tmp_path / "landed here" / "archive_pages.parquet"
    landing_dir.mkdir(parents=True)
    records = [*map(poll, range(1, 9)), poll(9, end_time=None)]
    inbox_dir = write_to_inbox(tmp_path / "inbox", schemas.POLL_BATCHES, records)
    on_time_pages = [page(batch_id, 0, [entry(1)]) for batch_id in range(1, 8)]
    initial_sightings = write_and_ingest("first", on_time_pages)
    assert initial_sightings == [(batch_id, 1) for batch_id in range(1, 8)]
    old_poll_page, empty_poll_page, unfinished_poll_page = (
        page(batch_id, 1, [entry(2)]) for batch_id in (1, 8, 9)
    )
    assert write_and_ingest("second 100%", [empty_poll_page, unfinished_poll_page]) == [
        *initial_sightings,
        (8, 2),
    ]
    assert write_and_ingest("first", [*on_time_pages, old_poll_page]) == sorted(
        [*initial_sightings, (1, 2), (8, 2)]
    )
    previous_commit_number = warehouse.commit_number
    with unreadable([landing_dir]):
        polls.stream_polls(
            warehouse, inbox_dir, Inputs(spark, landing_dir.parent), RULES
        )
    assert warehouse.commit_number == previous_commit_number


def test_change_feed_tracks_ad_state_without_reading_its_output(warehouse, tmp_path):
    def write_and_ingest(batch_id: int, *entries: dict) -> None:
        pages = [page(batch_id, 0, list(entries))]
        inbox_dir = write_to_inbox(tmp_path / "inbox", schemas.ARCHIVE_PAGES, pages)
        responses.stream_changes(warehouse, inbox_dir)

    write_and_ingest(1, entry(1), entry(1, ad_creative_body="Text"), entry(2), entry(3))
    with unreadable(warehouse.folders(responses.CHANGE_FEED)):
        write_and_ingest(
            70, entry(1, ad_creative_body="Text", page_name="Oak"), entry(2), entry(4)
        )
    feed = warehouse.read(responses.CHANGE_FEED).filter("batch_id = 70")
    assert collect_sorted(feed, "id", "version_no", "changed_fields") == [
        (1, 3, "page_name"),
        (4, 1, None),
    ]
    state = collect_sorted(warehouse.read(responses.FEED_STATE).drop("hashes"))
    assert state == [(1, 3, 70), (2, 1, 1), (3, 1, 1), (4, 1, 70)]


def test_change_feed(run_stream):
    job = responses.stream_changes
    target = responses.CHANGE_FEED
    run_stream(
        job, schemas.ARCHIVE_PAGES, complete_poll_batches(), target, "stream_changes"
    )


def test_new_ad_alerts(spark, data_dir, run_stream):
    ads, _, labels = Inputs(spark, data_dir).report_inputs()
    run_stream(
        lambda store, inbox_dir: responses.stream_new_ad_alerts(
            store, inbox_dir, ads, labels
        ),
        schemas.ARCHIVE_PAGES,
        complete_poll_batches(),
        responses.NEW_AD_ALERTS,
        "stream_new_ad_alerts",
    )


def test_crawl_health(run_stream):
    pages = TABLES[schemas.ARCHIVE_PAGES]
    batches = [pages[:50], pages[40:]]
    job = responses.stream_crawl_health
    target = responses.CRAWL_HEALTH
    run_stream(job, schemas.ARCHIVE_PAGES, batches, target, "stream_crawl_health")


def test_published_ads(run_stream):
    table = schemas.PUBLISHED_ADS
    run_stream(
        uploads.stream_publish_ads,
        table,
        shuffled_uploads(),
        table,
        "stream_publish_ads",
    )


def test_funder_totals(run_stream):
    run_stream(
        lambda store, inbox_dir: uploads.stream_funder_totals(
            store, inbox_dir, RULES.funder_threshold
        ),
        schemas.PUBLISHED_ADS,
        shuffled_uploads(),
        uploads.FUNDER_TOTALS,
        "stream_funder_totals",
    )
