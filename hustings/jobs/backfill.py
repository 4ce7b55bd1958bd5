"""Backfill search term matches for ads that polling could not find with those terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.mentions import count_mentions
from hustings.operators.responses import polled_terms
from hustings.schemas import BACKFILLED_KEYWORDS
from hustings.sources.scratch import materialize
from hustings.sources.warehouse import Warehouse, overwrite_table


def backfill_search_terms(
    warehouse: Warehouse, ads: DataFrame, polls: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Match ad text against all polled terms; return each (ad, term) pair with a ``recorded`` flag.

    Polling never returns ads that stopped before a term was added. Pairs missing from ``keywords``
    overwrite :data:`BACKFILLED_KEYWORDS`, which keeps them separate from the matches returned by
    the archive. ``term_batch_id`` identifies the first poll configured with the term.
    """
    grouped_terms = polled_terms(polls).groupBy(F.col("search_term").alias("keyword"))
    first_polls = materialize(
        grouped_terms.agg(F.min("batch_id").alias("term_batch_id")), "terms"
    )
    recorded_pairs = keywords.selectExpr(
        "ad_id", "keyword", "true AS recorded"
    ).distinct()
    matches = count_mentions(ads, first_polls).join(
        recorded_pairs, ["ad_id", "keyword"], "left"
    )
    columns = (
        "ad_id",
        "keyword",
        "mentions",
        "recorded",
        "term_batch_id",
        "funding_entity",
    )
    matches = materialize(
        matches.fillna({"recorded": False}).select(*columns), "mentions"
    )
    overwrite_table(warehouse, BACKFILLED_KEYWORDS, matches.filter("NOT recorded"))
    return matches
