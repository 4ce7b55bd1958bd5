"""Tests for named queries, using small tables with hand-calculated expected results."""

from __future__ import annotations

from collections import Counter

import pytest

from hustings import schemas
from hustings.plans import (
    funders,
    ingestion,
    lifecycle,
    reporting,
    spend,
    steps,
    streams,
)
from tests.rows import (
    ad,
    utc_time,
    day,
    entry,
    label,
    page,
    poll,
    rate,
    collect_sorted,
    write_tables,
)

# Dummy ad that never ran; its stop date extends the calendar to the end of the year.
CALENDAR_AD = ad(999, None, "12-31")


@pytest.fixture
def tables(tmp_path):
    def write(**rows_by_table: list[dict]) -> str:
        return write_tables(
            tmp_path,
            {
                getattr(schemas, name.upper()): rows
                for name, rows in rows_by_table.items()
            },
        )

    return write


def demographic_share(ad_id: int, age: str, percentage: float) -> dict:
    return {"ad_id": ad_id, "age": age, "gender": "female", "percentage": percentage}


def ad_with_spend(
    ad_id: int, funder: str | None, start: str, stop: str | None, spend_upper, **columns
) -> dict:
    return ad(
        ad_id, start, stop, funding_entity=funder, spend_upper=spend_upper, **columns
    )


def test_demographic_facts_keep_small_funders_null_bounds_and_duplicate_labels(
    spark, tables
):
    ads = [
        ad_with_spend(1, "Small", "08-24", "08-25", 40, spend_lower=20),
        ad_with_spend(2, None, "09-06", "09-07", None, spend_lower=100, currency="USD"),
        ad_with_spend(3, "Small", "09-01", "09-01", 5),
        ad_with_spend(
            4, "Small", "09-01", "09-01", 5, capture_date_time=utc_time("01-01", 0)
        ),
    ]
    data_dir = tables(
        ads=[*ads, CALENDAR_AD],
        ad_demographics=[
            demographic_share(1, "65+", 0.5),
            demographic_share(2, "18-24", 0.2),
            demographic_share(4, "65+", 1.0),
        ],
        funder_affiliations=[label("Small", "snp")] * 2 + [label(None, "green")],
        exchange_rates=[rate("USD", "09-06", 2.0), rate("USD", "09-07", 0.0)],
    )
    columns = ("ad_id", "delivery_day", "affiliation_party", *schemas.SPEND_MEASURES)
    assert collect_sorted(
        reporting.daily_demographic_facts(spark, data_dir), *columns
    ) == [
        *[(1, day("08-25"), "snp", 5, 10, 7.5)] * 2,
        (2, day("09-06"), None, 5, None, None),
    ]


def test_spot_checks_require_exchange_rate_even_for_gbp_and_limit_to_ten_rows(
    spark, tables
):
    ads = [
        ad(1, "11-01", "11-02", funding_entity="A", spend_lower=20),
        ad(2, "11-02", "11-03", funding_entity="A", spend_lower=0, impressions_lower=8),
        ad(3, "11-02", "11-21", currency="USD", funding_entity="B", spend_lower=80),
    ]
    usd_rates = [rate("USD", f"11-{n}", 2) for n in range(10, 22)]
    data_dir = tables(
        ads=[*ads, CALENDAR_AD],
        ad_demographics=[
            demographic_share(1, "65+", 0.5),
            demographic_share(1, "65+", 0.1),
            demographic_share(3, "65+", 1.0),
        ],
        funder_affiliations=[label("A", "snp"), label("A")],
        exchange_rates=[rate("GBP", "11-02", 1), *usd_rates],
    )
    columns = ("ad_id", "delivery_day", "daily_spend_gbp")
    usd_ad_rows = [(3, day(f"11-{n}"), 2) for n in range(10, 19)]
    daily_query = reporting.spot_check_daily
    affiliated_query = reporting.spot_check_affiliated
    assert collect_sorted(daily_query(spark, data_dir), *columns) == [
        (2, day("11-02"), 0),
        *usd_ad_rows,
    ]
    assert (
        collect_sorted(affiliated_query(spark, data_dir), *columns)
        == [(1, day("11-02"), 10)] * 2 + usd_ad_rows[:8]
    )
    demographic_df = reporting.spot_check_demographic(spark, data_dir)
    expected = [(1, None), (1, "snp"), (5, None), (5, "snp")]
    assert (
        collect_sorted(demographic_df, "daily_spend_gbp", "affiliation_party")
        == expected
    )


def test_select_scope_matches_exactly_without_duplicating_sightings(spark, tables):
    platforms = {1: None, 2: [], 3: ["CHAT", "CHAT", "FEED"], 4: ["feed"], 5: [None]}
    entries = [
        entry(ad_id, publisher_platforms=names) for ad_id, names in platforms.items()
    ]
    out_of_scope_params = [
        {"country": "gb"},
        {"ad_status": "ALL"},
        {"ad_type": "ALL"},
        {"search_term": "Vote"},
    ]
    pages = [page(1, 0, entries)] * 2 + [page(2, 0, entries), page(3, 0, entries)]
    pages += [
        page(1, page_number, entries, **params)
        for page_number, params in enumerate(out_of_scope_params, 1)
    ]
    polls = [poll(1, search_terms=["vote", "vote"]), poll(2, search_terms=None)]
    in_scope_df = ingestion.select_scope(
        spark, tables(archive_pages=pages, poll_batches=polls)
    )
    assert collect_sorted(in_scope_df, "batch_id", "list_pos", "id") == [
        (1, 0, 1),
        (1, 1, 2),
        (1, 2, 3),
    ]


def test_response_with_trailing_json_content_is_quarantined(spark, tables):
    valid_body = page(1, 0, [entry(1)])["body"]
    pages = [
        page(1, 0, valid_body + ',"x":1'),
        page(1, 1, valid_body + ',"paging":{"next":"2"}'),
    ]
    data_dir = tables(archive_pages=pages)
    quarantined_df = ingestion.quarantine_responses(spark, data_dir)
    assert collect_sorted(quarantined_df, "reason") == [("unreadable_body",)] * 2
    assert ingestion.parse_ad_sightings(spark, data_dir).isEmpty()


def test_audience_rows_include_sighting_key(spark, tables):
    duplicate_entries = [
        entry(7, region_distribution=[{"region": "Wales", "percentage": 1}])
    ] * 2
    regions_df = steps.explode_regions(
        spark, tables(archive_pages=[page(0, 5, duplicate_entries)] * 2)
    )
    columns = ("response_id", "entry_pos", "ad_id", "list_pos")
    assert collect_sorted(regions_df, *columns) == [(5, 0, 7, 0), (5, 1, 7, 0)]


def test_churn_and_activity_spells_compare_only_finished_active_only_polls(
    spark, tables
):
    ad_ids_by_batch = {1: [1, 1, 2], 2: [3], 3: [1, 3], 4: [2], 5: [2], 0: [1]}
    polls = [
        poll(1),
        poll(2, active_only=False),
        poll(3),
        poll(4, end_time=None),
        poll(5),
        poll(6),
    ]
    data_dir = tables(
        sighting_log=[
            {"batch_id": batch_id, "ad_id": ad_id}
            for batch_id, ad_ids in ad_ids_by_batch.items()
            for ad_id in ad_ids
        ],
        poll_batches=polls,
        archive_pages=[page(6, 0, [entry(4)])] * 2,
        ads=[ad(1, funding_entity="A")],
    )
    assert collect_sorted(lifecycle.poll_churn(spark, data_dir)) == [
        (1, 3, 2, 2, None, None),
        (2, 1, 1, 1, None, None),
        (3, 2, 2, 0, 1, 1),
        (4, 1, 1, 0, None, None),
        (5, 1, 1, 0, 0, 2),
        (6, 1, 1, 1, 0, 1),
    ]
    start_times = {row["id"]: row["start_time"] for row in polls}
    assert collect_sorted(lifecycle.ad_activity_spells(spark, data_dir)) == [
        (1, 1, "A", 1, 3, 2, 3, start_times[1], start_times[5]),
        (2, 1, None, 1, 1, 1, 1, start_times[1], start_times[3]),
        (2, 2, None, 5, 5, 1, 1, start_times[5], None),
        (3, 1, None, 3, 3, 1, 1, start_times[3], start_times[5]),
    ]


def test_subtotals_count_distinct_ads_across_months_and_separate_null_labels_from_totals(
    spark, tables
):
    ads = [
        ad_with_spend(1, "A", "08-31", "09-01", 20_000),
        ad_with_spend(2, None, "09-01", "09-01", None),
        CALENDAR_AD,
    ]
    data_dir = tables(ads=ads, funder_affiliations=[label("A", "green")])
    columns = (
        "month_start",
        "affiliation_party",
        "spend_gbp_mid",
        "ad_count",
        "funder_count",
    )
    rows = collect_sorted(reporting.spend_subtotals(spark, data_dir), "level", *columns)
    assert Counter(row[0] for row in rows) == {
        0: 3,
        1: 3,
        2: 2,
        3: 2,
        4: 2,
        5: 2,
        6: 1,
        7: 1,
    }
    assert [row for row in rows if row[0] in (3, 5, 7)] == [
        (3, day("08-01"), None, 10_000, 1, 1),
        (3, day("09-01"), None, 10_000, 2, 1),
        (5, None, None, None, 1, 0),
        (5, None, "green", 20_000, 1, 1),
        (7, None, None, 20_000, 2, 1),
    ]


def test_weekly_ranking_breaks_ties_by_name_and_keeps_previous_rank_outside_top_20(
    spark, tables
):
    tied_ads = [
        ad_with_spend(n, f"F{n:02d}", "09-08", "09-08", 20_000) for n in range(22)
    ]
    later_ads = [
        ad_with_spend(30, "F21", "09-09", "09-09", None),
        ad_with_spend(31, "F00", "09-16", "09-16", 5),
    ]
    ads = [
        *tied_ads,
        *later_ads,
        ad_with_spend(40, None, "09-09", "09-09", 99),
        CALENDAR_AD,
    ]
    columns = ("week_start", "spend_rank", "funding_entity", "spend", "previous_rank")
    assert collect_sorted(
        spend.weekly_funder_ranking(spark, tables(ads=ads)), *columns
    ) == [
        *((day("09-02"), n + 1, f"F{n:02d}", 20_000, None) for n in range(20)),
        (day("09-09"), 1, "F21", 0, 22),
        (day("09-16"), 1, "F00", 5, None),
    ]


def test_restatement_counts_added_removed_and_changed_ads_up_to_earlier_report_date(
    spark, tables
):
    running_ad = ad_with_spend(1, None, "12-03", None, 100)
    unchanged_ad = ad_with_spend(2, None, "12-03", "12-03", 7)
    data_dir = tables(
        published_ads=[
            running_ad,
            unchanged_ad,
            unchanged_ad,
            ad_with_spend(3, None, "12-02", "12-02", 5),
            CALENDAR_AD,
        ],
        ads=[
            running_ad,
            unchanged_ad,
            ad_with_spend(4, None, "12-03", "12-03", None),
            CALENDAR_AD,
        ],
    )
    assert collect_sorted(reporting.report_restatement(spark, data_dir)) == [
        (day("12-02"), None, 5, 0, 0, 1, 0),
        (day("12-03"), None, 107, 17, 1, 0, 1),
    ]


def test_funder_totals_are_clamped_to_max_bigint_on_overflow(spark, tables):
    max_bigint = 2**63 - 1
    ads = [
        ad_with_spend(ad_id, name, "09-01", None, max_bigint, page_id="1")
        for ad_id, name in enumerate("AAaa")
    ]
    data_dir = tables(ads=ads, published_ads=ads)
    for query, column in (
        (funders.large_funders, "spend"),
        (funders.funder_name_variants, "group_spend"),
        (funders.funder_page_networks, "network_spend"),
        (streams.stream_funder_totals, "spend"),
    ):
        assert collect_sorted(query(spark, data_dir), column) == [(max_bigint,)] * 2
