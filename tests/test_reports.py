"""Tests for the report tables, using ads with hand-calculated expected values."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hustings import schemas
from hustings.config import NEVER_REFRESHED, ReportRules
from hustings.functions.text import text_digest
from hustings.jobs import reports
from hustings.jobs.upkeep import follow_store
from hustings.operators.facts import daily_facts, daily_facts_unfilled
from hustings.operators.funders import count_large_labelled_funders
from hustings.operators.quality import DataQualityError
from hustings.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, physical_plan
from tests.rows import (
    NOW,
    ad,
    utc_time,
    day,
    entry,
    make_df,
    label,
    page,
    poll,
    rate,
    ingest_pages,
    overwrite_tables,
    collect_sorted,
    unreadable,
)

RULES = ReportRules(as_of=day("09-10"))


def ad_with_spend_range(ad_id, funder, start, stop, lower, upper, **columns) -> dict:
    bounds = {"spend_lower": lower, "spend_upper": upper}
    defaults = {"creative_body": f"Text {ad_id}"}
    return ad(ad_id, start, stop, funding_entity=funder, **bounds, **defaults | columns)


ADS = [
    ad_with_spend_range(
        1, "A", "09-01", "09-04", 10000, 14999, creative_body="Shared", page_id="9"
    ),
    ad_with_spend_range(
        2, "A", "09-01", "09-02", 100, 199, creative_body="Shared", page_id="10"
    ),
    ad_with_spend_range(3, "A", "09-06", "09-09", 1000, 1500, currency="USD"),
    ad_with_spend_range(4, "A", "09-07", None, 400, None),
    ad_with_spend_range(
        5,
        "A",
        "09-01",
        "09-20",
        300,
        399,
        active=False,
        became_inactive=utc_time("09-03"),
    ),
    ad_with_spend_range(6, "A", "08-23", "08-26", 400, 499),
    ad_with_spend_range(7, "B", "09-01", "09-02", 5000, 10000),
    ad_with_spend_range(8, None, "09-01", "09-01", 0, 99),
    ad_with_spend_range(9, None, "09-06", "09-06", 0, 99, currency="USD"),
    ad_with_spend_range(10, "A", "09-01", "09-01", 0, 99, currency=None),
    ad_with_spend_range(11, "A", "09-12", None, 0, 99),
    ad_with_spend_range(12, "A", "09-01", "09-02", 0, 99, active=False),
    ad_with_spend_range(13, "C", "09-01", "09-02", 50000, None),
    ad_with_spend_range(14, "A", "09-05", "09-05", None, None),
]
RATES = [rate("USD", "09-06", 1.25), rate("USD", "09-09", 1.25)]
LABELS = [
    label(None, "snp"),
    label("B"),
    label("A", "green", "remain"),
    label("A", "labour", "leave"),
]


def make_report_inputs(
    spark, ads=ADS, rates=RATES, labels=LABELS
) -> reports.ReportInputs:
    return reports.ReportInputs(
        make_df(spark, schemas.ADS, ads),
        make_df(spark, schemas.EXCHANGE_RATES, rates),
        make_df(spark, schemas.FUNDER_AFFILIATIONS, labels),
    )


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("reports")))
    reports.refresh_reports(warehouse, make_report_inputs(spark), RULES, NOW)
    return warehouse


def test_spend_is_prorated_over_full_delivery_window(refreshed):
    facts = collect_sorted(
        refreshed.read(schemas.DAILY_FACTS), "ad_id", "spend_gbp_mid"
    )
    assert Counter(facts) == {
        (1, 3124.875): 4,
        (2, 74.75): 2,
        (3, 250): 2,
        (4, 100): 4,
        (5, 116.5): 3,
        (6, 112.375): 2,
        (8, 49.5): 1,
        (14, None): 1,
    }


def test_delivery_windows_can_be_empty_or_null(refreshed):
    days_by_ad = dict(
        collect_sorted(
            refreshed.read(schemas.DELIVERY_WINDOWS), "ad_id", "days_running"
        )
    )
    assert (days_by_ad[5], days_by_ad[11], days_by_ad[12]) == (3, -1, None)


def test_daily_totals_sum_facts_with_one_label_pair_per_funder(refreshed):
    totals = refreshed.read(schemas.DAILY_TOTALS)
    assert collect_sorted(totals.selectExpr("count(*)", "sum(spend_gbp_mid)")) == [
        (13, 14172.75)
    ]
    labels = set(collect_sorted(totals, *schemas.LABELLED_FUNDER))
    assert labels == {("A", "labour", "remain"), (None, None, None)}


def test_top_creatives_group_identical_text_and_apply_strict_threshold(refreshed):
    creatives = refreshed.read(schemas.TOP_CREATIVES)
    assert creatives.count() == 11
    shared_creative = creatives.filter(
        "creative_body = 'Shared' AND delivery_day = '2019-09-01'"
    )
    assert collect_sorted(shared_creative, "spend_gbp_mid", "instances", "page_id") == [
        (3199.625, 2, "10")
    ]


@pytest.mark.parametrize(("full_calendar", "days"), [(False, (1, 2)), (True, (2, 4))])
def test_calendar_ends_before_latest_stop_date_unless_full_calendar(
    spark, full_calendar, days
):
    ads = [row for row in ADS if row["id"] != 5]
    facts = daily_facts(
        *make_report_inputs(spark, ads), replace(RULES, full_calendar=full_calendar)
    )
    row_counts = Counter(row["ad_id"] for row in facts.collect())
    assert (row_counts[3], row_counts[4]) == days


def test_calendar_includes_as_of_date_when_all_stop_dates_are_null(spark):
    facts = daily_facts(
        *make_report_inputs(
            spark, [ad_with_spend_range(1, None, "09-09", None, 0, 10)]
        ),
        RULES,
    )
    assert collect_sorted(facts, "delivery_day") == [(day("09-09"),), (day("09-10"),)]


def test_max_bigint_spend_bounds_do_not_overflow(spark):
    ads = [
        ad_with_spend_range(ad_id, "A", "09-10", None, None, 2**63 - 1)
        for ad_id in (1, 2)
    ]
    assert (
        collect_sorted(
            daily_facts(*make_report_inputs(spark, ads), RULES), "spend_gbp_mid"
        )
        == [(2.0**63,)] * 2
    )


@pytest.mark.parametrize(("repeat_labels", "copies"), [(False, 2), (True, 4)])
def test_unfilled_facts_fan_out_per_label_and_preserve_null_bounds(
    spark, repeat_labels, copies
):
    inputs = make_report_inputs(spark, labels=LABELS * 2)
    facts = daily_facts_unfilled(*inputs, RULES, NEVER_REFRESHED, repeat_labels).filter(
        "ad_id = 4"
    )
    assert (
        collect_sorted(facts, *schemas.SPEND_MEASURES)
        == [(100, None, None)] * 4 * copies
    )


@pytest.mark.parametrize(("require_label", "count"), [(False, 2), (True, 1)])
def test_unlabelled_large_funders_count_unless_a_label_is_required(
    spark, require_label, count
):
    ads, _, labels = make_report_inputs(spark)
    assert collect_sorted(
        count_large_labelled_funders(ads, labels, 9000, require_label)
    ) == [(count,)]


def test_duplicate_ad_fails_refresh_before_any_write(spark, warehouse):
    with pytest.raises(DataQualityError, match="twice"):
        reports.refresh_reports(
            warehouse, make_report_inputs(spark, [*ADS, ADS[0]]), RULES, NOW
        )
    assert warehouse.files.names(warehouse.root) == []


@pytest.mark.parametrize(
    "table", [schemas.DAILY_FACTS, schemas.DAILY_TOTALS, schemas.TOP_CREATIVES]
)
@pytest.mark.parametrize(
    ("condition", "days"),
    [("= '2019-08-25'", ["08-25"]), ("< '2019-09-01'", ["08-25", "08-26"])],
)
def test_date_filter_prunes_month_partitions(spark, refreshed, table, condition, days):
    refreshed.create_views()
    with unreadable(
        path for path in refreshed.folders(table) if "=2019-08-01" not in path
    ):
        for df in (refreshed.read(table), spark.table(table.name)):
            august_df = df.filter(f"delivery_day {condition}")
            assert re.search(
                r"PartitionFilters: \[.*delivery_month#\d+ IN", physical_plan(august_df)
            )
            assert set(collect_sorted(august_df, "delivery_day")) == {
                (day(month_day),) for month_day in days
            }


def test_updating_one_long_running_ad_reads_only_its_bucket(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(reports, "ADS_PER_BUCKET", 10)
    rules = replace(RULES, as_of=day("11-10"))
    ads = [
        ad_with_spend_range(ad_id, "A", "08-01", None, 0, 1000) for ad_id in range(60)
    ]
    reports.rebuild_facts(warehouse, make_report_inputs(spark, ads), rules, NOW)
    bucket = (
        warehouse.scan(schemas.DAILY_FACTS).filter("ad_id = 0").first()["ad_bucket"]
    )
    partition_dirs = warehouse.folders(schemas.DAILY_FACTS)
    unaffected_dirs = {
        path for path in partition_dirs if not path.endswith(f"ad_bucket={bucket}")
    }
    assert (len(partition_dirs), len(unaffected_dirs)) == (4 * 6, 4 * 5)
    updated_inputs = make_report_inputs(
        spark, [ads[0] | {"spend_upper": 5000}, *ads[1:]]
    )
    with unreadable(unaffected_dirs):
        facts = reports.incremental_facts(warehouse, updated_inputs, rules, NOW)
    assert (
        set(partition_dirs) & set(warehouse.folders(schemas.DAILY_FACTS))
        == unaffected_dirs
    )
    assert_same_rows(facts.drop("added_date_time"), daily_facts(*updated_inputs, rules))


def test_incremental_update_matches_full_rebuild_for_all_reports(
    spark, warehouse, refreshed
):
    deleted_ad = ad_with_spend_range(20, "Gone", "09-01", "09-02", 0, 90_000)
    initial_ads = [
        *ADS[2:7],
        *ADS[8:],
        ADS[0] | {"creative_body": "Reworded since"},
        deleted_ad,
    ]
    reports.refresh_reports(
        warehouse, make_report_inputs(spark, initial_ads), RULES, NOW
    )
    reports.incremental_facts(warehouse, make_report_inputs(spark), RULES, NOW)
    for table in schemas.REPORT_TABLES:
        assert_same_rows(warehouse.read(table), refreshed.read(table))


def test_aggregates_are_skipped_on_batch_id_change_but_updated_on_rate_change(
    spark, warehouse
):
    reports.refresh_reports(warehouse, make_report_inputs(spark), RULES, NOW)
    repolled_ads = [row | {"batch_id": 40} for row in ADS]
    aggregate_tables = (schemas.DAILY_TOTALS, schemas.TOP_CREATIVES)
    with unreadable(
        path for table in aggregate_tables for path in warehouse.folders(table)
    ):
        facts = reports.incremental_facts(
            warehouse, make_report_inputs(spark, repolled_ads), RULES, NOW
        )
    assert set(collect_sorted(facts, "batch_id")) == {(40,)}
    new_rate_inputs = make_report_inputs(spark, rates=[rate("USD", "09-06", 2.5)])
    reports.incremental_facts(warehouse, new_rate_inputs, RULES, NOW)
    expected = reports.creative_totals(new_rate_inputs, RULES)
    assert_same_rows(warehouse.read(schemas.TOP_CREATIVES), expected)


def test_refresh_after_poll_hashes_text_only_for_restated_ads(warehouse, monkeypatch):
    def guarded_digest(*columns: str):
        is_unchanged = F.col("creative_body") == "Text 1"
        return F.when(is_unchanged, F.raise_error("digested again")).otherwise(
            text_digest(*columns)
        )

    overwrite_tables(
        warehouse,
        {
            schemas.ADS: [
                ad_with_spend_range(ad_id, "A", "09-09", None, 0, 20_000)
                for ad_id in (1, 2)
            ]
        },
    )
    follow_store(warehouse, RULES, NOW)
    reworded_entry = entry(
        2,
        ad_creative_body="Reworded",
        ad_delivery_start_time="2019-09-10T12:00:00+0000",
        funding_entity="A",
        spend={"upper_bound": 300},
    )
    ingest_pages(
        warehouse, [page(2, 0, [reworded_entry])], [poll(2, active_only=False)]
    )
    monkeypatch.setattr("hustings.operators.reports.text_digest", guarded_digest)
    follow_store(warehouse, RULES, NOW)
    creatives = collect_sorted(
        warehouse.read(schemas.TOP_CREATIVES), "creative_body", "spend_gbp_mid"
    )
    assert creatives == [("Reworded", 300), ("Text 1", 5_000), ("Text 1", 5_000)]


def test_incremental_update_restates_only_affected_ads(spark, warehouse):
    assert reports.last_refresh(warehouse) == NEVER_REFRESHED
    reports.rebuild_facts(warehouse, make_report_inputs(spark), RULES, NOW)
    august_dir = warehouse.folders(schemas.DAILY_FACTS)[0]
    threshold_crossing_ads = [
        *ADS[1:],
        ad_with_spend_range(15, "B", "09-03", "09-03", 0, 1),
        ADS[0] | {"id": 16},
    ]
    updated_rates = [*RATES, rate("USD", "09-07", 2.0), rate("GBP", "09-01", 1.0)]
    next_day_rules = replace(RULES, as_of=day("09-11"))
    updates = [
        (make_report_inputs(spark, rates=updated_rates), {3, 4}),
        (make_report_inputs(spark, threshold_crossing_ads, updated_rates), {7, 15, 16}),
        (
            make_report_inputs(
                spark,
                threshold_crossing_ads,
                updated_rates,
                [*LABELS, label("B", "plaid")],
            ),
            {7, 15},
        ),
        (
            make_report_inputs(
                spark,
                threshold_crossing_ads,
                updated_rates,
                [*LABELS, label("B", "plaid")],
            ),
            set(),
        ),
    ]
    for hours, (inputs, expected_ids) in enumerate(updates, start=1):
        now = NOW + timedelta(hours=hours)
        facts = reports.incremental_facts(warehouse, inputs, next_day_rules, now)
        assert_same_rows(
            facts.drop("added_date_time"), daily_facts(*inputs, next_day_rules)
        )
        restated = facts.filter(facts["added_date_time"] == now)
        assert {row["ad_id"] for row in restated.collect()} == expected_ids
    assert august_dir in warehouse.folders(schemas.DAILY_FACTS)
    assert reports.last_refresh(warehouse) == NOW + timedelta(hours=3)
