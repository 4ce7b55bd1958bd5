"""Test the search term backfill over stored ad text against hand-computed results."""

from __future__ import annotations

from hustings import schemas
from hustings.jobs.backfill import backfill_search_terms
from tests.rows import ad, make_df, poll, collect_sorted


def test_terms_match_whole_words_in_order_within_one_field(spark, warehouse):
    ads = [
        ad(
            1,
            creative_body="CLEAN, air! clean\nair",
            creative_link_title="Clean air for HS2",
        ),
        ad(
            2,
            creative_body="Railways, air clean",
            creative_link_caption="air",
            page_name="rail",
        ),
        ad(3, creative_link_description="No no no: RAIL", funding_entity="Oak"),
        ad(4),
    ]
    polls = [
        poll(
            7,
            search_terms=[
                "clean air",
                "Clean-Air",
                "rail",
                "no no",
                "hs2",
                "hs",
                "?",
                None,
            ],
        ),
        poll(5, search_terms=["rail", "rail", ""]),
        poll(6, search_terms=None),
    ]
    keywords = [{"ad_id": 1, "keyword": "clean air"}, {"ad_id": 3, "keyword": "Rail"}]
    tables = zip(
        (schemas.ADS, schemas.POLL_BATCHES, schemas.AD_KEYWORDS), (ads, polls, keywords)
    )
    result = backfill_search_terms(
        warehouse, *(make_df(spark, *table) for table in tables)
    )
    expected = [
        (1, "Clean-Air", 3, False, 7, None),
        (1, "clean air", 3, True, 7, None),
        (1, "hs2", 1, False, 7, None),
        (3, "no no", 2, False, 7, "Oak"),
        (3, "rail", 1, False, 5, "Oak"),
    ]
    assert collect_sorted(result) == expected
    expected_backfill = [(*row[:3], row[4]) for row in expected if not row[3]]
    assert (
        collect_sorted(warehouse.read(schemas.BACKFILLED_KEYWORDS)) == expected_backfill
    )
    assert not warehouse.has(schemas.AD_KEYWORDS)
