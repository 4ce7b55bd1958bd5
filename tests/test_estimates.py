"""Tests that sketch estimates match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from hustings import schemas
from hustings.analytics.lifecycle import daily_ad_sketches, distinct_ads_between
from hustings.plans import lifecycle, spend
from hustings.plans.statements import statement
from tests.comparison import run_sql
from tests.rows import day, make_df, poll, collect_sorted


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, sample_dirs) -> str:
    return awkward_dir if request.param == "awkward" else str(sample_dirs / "sf0.1")


def test_distinct_ads_per_day_and_week(spark, data_dir):
    counts = run_sql(data_dir, statement("exact_distinct_ads")).to_pylist()
    exact = {(row["poll_day"], row["affiliation_party"]): row for row in counts}
    estimates = lifecycle.approx_distinct_ads(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact[row["poll_day"], row["affiliation_party"]]
        assert row["sightings"] == expected["sightings"]
        for column in ("ads_day", "ads_7d"):
            assert row[column] == pytest.approx(expected[column], rel=0.03)


def test_daily_sketches_estimate_distinct_ads_over_date_range(spark):
    sightings_df = spark.range(300_000).selectExpr(
        "id % 3 AS batch_id", "id % 100000 AS ad_id"
    )
    polls_df = make_df(spark, schemas.POLL_BATCHES, map(poll, range(3)))
    ads_df = make_df(spark, schemas.ADS)
    labels_df = make_df(spark, schemas.FUNDER_AFFILIATIONS)
    sketches_df = daily_ad_sketches(sightings_df, polls_df, ads_df, labels_df)
    estimate = collect_sorted(
        distinct_ads_between(sketches_df, day("12-01"), day("12-02"))
    )
    assert estimate == [(None, pytest.approx(100_000, rel=0.03))]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = run_sql(data_dir, statement("sorted_daily_spend")).to_pylist()
    exact = {
        (row["month_start"], row["affiliation_party"]): row["spend"] for row in groups
    }
    estimates = spend.approx_daily_spend_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        values = exact[row["month_start"], row["affiliation_party"]]
        assert row["ad_days"] == len(values)
        tolerance = 0.002 * len(values) + 1
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = bisect_left(values, row[column] - 1e-9) + 1
            max_rank = bisect_right(values, row[column] + 1e-9)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )
