"""Property-based tests for invariants of the daily facts."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hustings import schemas
from hustings.analytics.reconciliation import spend_reconciliation
from hustings.config import ReportRules
from hustings.operators.facts import daily_facts, route_ads
from hustings.operators.relational import union_by_name
from tests.comparison import assert_same_rows
from tests.rows import ad, day, make_df, rate, collect_sorted

TIMES = st.none() | st.datetimes(datetime(2019, 8, 15), datetime(2019, 9, 20))
AMOUNTS = st.none() | st.integers(0, 20_000)
AD_COLUMNS = {
    "delivery_start_time": TIMES,
    "delivery_stop_time": TIMES,
    "became_inactive": TIMES,
    "active": st.none() | st.booleans(),
    "funding_entity": st.sampled_from([None, "A", "B"]),
    "currency": st.sampled_from(["GBP", "USD", None]),
    "spend_lower": AMOUNTS,
    "spend_upper": AMOUNTS,
}
ADS = st.lists(st.fixed_dictionaries(AD_COLUMNS), min_size=30, max_size=60)
RULES = ReportRules(as_of=day("09-10"))

few_large_examples = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def make_inputs(spark, rows: list[dict]) -> tuple:
    return (
        make_df(
            spark, schemas.ADS, [ad(ad_id, **row) for ad_id, row in enumerate(rows)]
        ),
        make_df(
            spark,
            schemas.EXCHANGE_RATES,
            [rate("USD", f"09-0{n}", 2.0) for n in range(2, 7)],
        ),
        make_df(spark, schemas.FUNDER_AFFILIATIONS),
    )


@few_large_examples
@given(rows=ADS)
def test_total_spend_reconciles_and_reported_spend_matches_facts(spark, rows):
    ads, rates, labels = make_inputs(spark, rows)
    declared = defaultdict(float)
    reconciled = defaultdict(float)
    reported = 0.0
    for row in rows:
        bounds = [
            row[name]
            for name in ("spend_lower", "spend_upper")
            if row[name] is not None
        ]
        declared[row["currency"]] += sum(bounds) / max(len(bounds), 1)
    for currency, outcome, _, spend in collect_sorted(
        spend_reconciliation(ads, rates, RULES)
    ):
        reconciled[currency] += spend
        if outcome == "reported":
            reported += spend if currency == "GBP" else spend / 2
    assert reconciled == pytest.approx(declared)
    facts = collect_sorted(
        daily_facts(ads, rates, labels, RULES).select(*schemas.SPEND_MEASURES).dropna()
    )
    assert sum(mid for _, _, mid in facts) == pytest.approx(reported)
    assert all(mid == pytest.approx((lower + upper) / 2) for lower, upper, mid in facts)


@few_large_examples
@given(rows=ADS)
def test_single_pass_facts_match_union_of_routes(spark, rows):
    ads, rates, labels = make_inputs(spark, rows)
    facts = daily_facts(ads, rates, labels, RULES)
    routed = route_ads(ads, RULES.base_currency).selectExpr("id AS ad_id", "route")
    branches = (
        facts.join(routed.filter(routed["route"] == route), "ad_id", "left_semi")
        for route in ("named_base", "named_foreign", "undisclosed_base")
    )
    assert_same_rows(union_by_name(*branches), facts)
