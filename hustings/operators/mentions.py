"""Keyword and phrase matching in ad text.

Each token of a text is joined to its offsets in all search terms, and each match implies a start
position for that term. A start position matched by every token of the term is a mention. Texts
are therefore scanned once regardless of the number of terms, and only tokens that occur in a
term are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import search_words
from hustings.operators.relational import skew_safe_join
from hustings.schemas import CREATIVE


def count_mentions(ads: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the ``mentions`` of each ``keyword`` per ``ad_id``, funder and row of ``terms``.

    A term matches where its words appear whole, consecutively and in order within one of the
    four text fields. Mentions may overlap. A term with no words never matches.
    """
    term_tokens = terms.withColumn("words", search_words("keyword")).selectExpr(
        *terms.columns, "size(words) AS length", "posexplode(words) AS (offset, word)"
    )
    ad_keys = ("ad_id", "funding_entity")
    ad_tokens = (
        ads.withColumnRenamed("id", "ad_id")
        .select(*ad_keys, F.posexplode(F.array(*CREATIVE)).alias("field", "text"))
        .select(
            *ad_keys, "field", F.posexplode(search_words("text")).alias("place", "word")
        )
    )
    matches = (
        skew_safe_join(ad_tokens, term_tokens, "word", how="inner")
        .groupBy(
            *ad_keys,
            *terms.columns,
            "length",
            "field",
            F.col("place") - F.col("offset"),
        )
        .agg(F.count("*").alias("votes"))
        .filter("votes = length")
    )
    return matches.groupBy(*ad_keys, *terms.columns).agg(F.count("*").alias("mentions"))
