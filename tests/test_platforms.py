"""Tests for merging other platforms' downloads with the tracked archive. All data is synthetic."""

from __future__ import annotations

import pytest

from hustings import schemas
from hustings.config import ReportRules
from hustings.jobs.platforms import load_downloads
from hustings.plans.platforms import merge_other_archives
from hustings.plans.statements import statement
from tests.comparison import assert_same_rows, run_sql
from tests.rows import ad, day, make_df, label, rate, collect_sorted, write_tables


def make_download(platform: str, month_day: str, *lines: str) -> list[dict]:
    return [
        {
            "platform": platform,
            "downloaded_on": day(month_day),
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in enumerate(["header", *lines])
    ]


def test_out_of_order_loads_keep_latest_records_and_quarantine_invalid_lines_once(
    warehouse,
):
    invalid_lines = {
        'v3,GBP,1,1,01/09/2019,,"Cut off': "broken_quoting",
        "v3,GBP,1,1,01/09/2019,": "too_few_fields",
        "v3,,1,1,01/09/2019,,A": "no_value",
        "v3,GBP,1,1,01/09/2019,31/09/2019,A": "bad_date",
        "v3,GBP,1,1,12/09/2019,20/09/2019,A": "ends_before_start",
        "v2,GBP,-1,1,01/09/2019,,A": "bad_spend",
    }
    updates = (
        "v1,GBP,7,1,01/09/2019,,A",
        "v1,GBP,8.50,many,02/09/2019,24/12/2019,,note",
    )
    newer = make_download("video", "09-11", *updates, *invalid_lines) + make_download(
        "radio", "09-11", "r1"
    )
    older = make_download(
        "video", "09-04", "v1,GBP,1,1,01/09/2019,,A", "v2,GBP,2,3,01/09/2019,,B"
    )
    for lines in (newer, older + newer[:5]):
        downloads_df = make_df(warehouse.spark, schemas.PLATFORM_DOWNLOADS, lines)
        records = load_downloads(warehouse, downloads_df)
    assert collect_sorted(records.drop("platform", "currency")) == [
        ("v1", day("09-02"), day("09-11"), None, 8.5, None, day("09-11"), 2),
        ("v2", day("09-01"), day("09-04"), "B", 2.0, 3, day("09-04"), 2),
    ]
    quarantined = collect_sorted(
        warehouse.read(schemas.QUARANTINED_DOWNLOADS), "line", "reason"
    )
    assert quarantined == sorted([*invalid_lines.items(), ("r1", "unknown_platform")])


def test_caps_week_at_download_date_and_quarantines_future_weeks(warehouse):
    weeks = [f"a1,A,2019-09-{first_day},GBP,7" for first_day in ("02", "09", "12")]
    downloads_df = make_df(
        warehouse.spark,
        schemas.PLATFORM_DOWNLOADS,
        make_download("search", "09-11", *weeks),
    )
    date_ranges = collect_sorted(
        load_downloads(warehouse, downloads_df), "first_day", "last_day"
    )
    assert date_ranges == [(day("09-02"), day("09-08")), (day("09-09"), day("09-11"))]
    quarantined = collect_sorted(
        warehouse.read(schemas.QUARANTINED_DOWNLOADS), "line", "reason"
    )
    assert quarantined == [(weeks[2], "ends_before_start")]


def test_latest_spend_is_prorated_converted_to_gbp_and_matched_to_funders(
    spark, tmp_path
):
    week_prefix = 'a1,"OAK TRUST, LTD",2019-09-02,GBP,'
    active_suffix = "40,1000,10/09/2019,,Stranger"
    tables = {
        schemas.PLATFORM_DOWNLOADS: [
            *make_download("search", "09-04", week_prefix + "3"),
            *make_download(
                "search", "09-11", week_prefix + "70", "a2,No week,soon,GBP,9"
            ),
            *make_download(
                "video",
                "09-11",
                *[f"v1,USD,{active_suffix}"] * 2,
                f"v2,XTS,{active_suffix}",
            ),
        ],
        schemas.ADS: [
            ad(1, "09-02", "09-02", funding_entity="Oak Trust", spend_upper=20_000)
        ],
        schemas.EXCHANGE_RATES: [rate("USD", "09-10", 2.0)],
        schemas.FUNDER_AFFILIATIONS: [label("Oak Trust", "green")],
    }
    rules = ReportRules(as_of=day("09-12"), full_calendar=True)
    merged = merge_other_archives(spark, write_tables(tmp_path, tables), rules)
    oak_funder = ("Oak Trust", "green", None)
    assert collect_sorted(merged) == [
        (day("09-02"), *oak_funder, 20_000, 10, 0, 20_010),
        *((day(f"09-0{n}"), *oak_funder, 0, 10, 0, 10) for n in range(3, 9)),
        (day("09-10"), "Stranger", None, None, 0, 0, 10, 10),
    ]


@pytest.mark.parametrize("sample", [False, True])
def test_funder_matching_preserves_daily_spend_totals(
    spark, awkward_dir, sample_dirs, sample
):
    data_dir = str(sample_dirs / "sf0.01") if sample else awkward_dir
    sql = f"""
        WITH days AS (
            SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE rate_date
            FROM ({statement("load_platform_downloads")})
        ), amounts AS (
            SELECT rate_date AS delivery_day,
                spend / IF(currency = 'GBP', 1, gbp_value) / (last_day - first_day + 1) AS spend
            FROM days LEFT JOIN exchange_rates USING (currency, rate_date)
            WHERE rate_date > '2019-08-24' AND (currency = 'GBP' OR gbp_value > 0)
            UNION ALL SELECT delivery_day, spend_gbp_mid FROM ({statement("daily_facts")})
        )
        SELECT delivery_day, coalesce(sum(spend), 0) AS spend FROM amounts GROUP BY delivery_day
    """
    daily_spend = (
        merge_other_archives(spark, data_dir).groupBy("delivery_day").sum("total_spend")
    )
    assert_same_rows(daily_spend.toDF("delivery_day", "spend"), run_sql(data_dir, sql))
