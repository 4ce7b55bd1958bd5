"""Word and n-gram analysis of ad text. Each distinct text is tokenized only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.parsing import evaluated_once
from hustings.functions.ranges import stable
from hustings.functions.text import phrases, text_digest, words
from hustings.operators.funders import attach_affiliations, resolve_affiliations
from hustings.operators.relational import skew_safe_join, top_n_per_group
from hustings.operators.reports import attach_creatives
from hustings.operators.similar_sets import similar_sets


def distinct_bodies(ads: DataFrame) -> DataFrame:
    """Return ``first_ad_id``, ``ad_count`` and ``words`` for each distinct creative body."""
    grouped = ads.filter("creative_body IS NOT NULL").groupBy("creative_body")
    return grouped.agg(
        F.min("id").alias("first_ad_id"), F.count("*").alias("ad_count")
    ).select(
        "first_ad_id", "ad_count", evaluated_once(words("creative_body")).alias("words")
    )


def party_distinctive_words(
    ads: DataFrame, labels: DataFrame, top_n: int = 20, min_docs: int = 5
) -> DataFrame:
    """Return each party's top words by lift in document frequency over the other parties.

    Texts are deduplicated per party, so each counts once regardless of how many ads use it.
    Window partitions contain one row per party.
    """
    party_col = "affiliation_party"
    hashed = ads.filter("creative_body IS NOT NULL").select(
        "id", "funding_entity", text_digest("creative_body").alias("body_key")
    )
    labelled = attach_affiliations(hashed, resolve_affiliations(labels)).dropna(
        subset=party_col
    )
    documents = labelled.groupBy(party_col, "body_key").agg(F.min("id").alias("ad_id"))
    totals = (
        documents.groupBy(party_col)
        .agg(F.count("*").alias("party_total"))
        .withColumn("other_total", F.expr("sum(party_total) OVER () - party_total"))
    )
    total_doc_freq = F.sum("party_docs").over(Window.partitionBy("word"))
    doc_freq = (
        attach_creatives(documents, ads)
        .select(
            party_col, F.explode(F.array_distinct(words("creative_body"))).alias("word")
        )
        .groupBy(party_col, "word")
        .agg(F.count("*").alias("party_docs"))
        .withColumn("other_docs", total_doc_freq - F.col("party_docs"))
        .filter(F.col("party_docs") >= min_docs)
    )
    party_rate = F.expr("(party_docs + 1) / (party_total + 2)")
    other_rate = F.expr("(other_docs + 1) / (other_total + 2)")
    scored = skew_safe_join(doc_freq, totals, party_col).withColumn(
        "lift", party_rate / other_rate
    )
    ranked = top_n_per_group(
        scored, [party_col], [stable("lift").desc(), "word"], top_n, "word_rank"
    )
    return ranked.select(
        party_col, "word_rank", "word", "party_docs", "other_docs", "lift"
    )


def frequent_slogans(ads: DataFrame, one_in_n: int = 100) -> DataFrame:
    """Return the word trigrams found in at least one in ``one_in_n`` ads, with exact ad counts."""
    total_ads = ads.agg(F.count("*")).scalar()
    return (
        distinct_bodies(ads)
        .select(F.explode(phrases(F.col("words"))).alias("phrase"), "ad_count")
        .groupBy("phrase")
        .agg(F.sum("ad_count").alias("ad_count"))
        .filter(F.col("ad_count") * one_in_n >= total_ads)
    )


def reworded_creatives(ads: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find near-duplicate bodies by word trigram similarity; return pairs of their first ad ids."""
    trigram_hashes = F.transform(
        phrases(F.col("words")), lambda trigram: F.xxhash64(trigram)
    )
    trigram_sets = (
        distinct_bodies(ads)
        .filter("size(words) >= 3")
        .select(F.col("first_ad_id").alias("id"), trigram_hashes.alias("elements"))
    )
    return similar_sets(trigram_sets, threshold).toDF(
        "ad_id_a", "ad_id_b", "similarity"
    )
