"""Topic modeling of ad texts using k-means clustering."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.analytics.wording import distinct_bodies
from hustings.functions.ranges import stable
from hustings.functions.text import text_digest
from hustings.operators.relational import skew_safe_join, top_n_per_group
from hustings.operators.sparse_vectors import feature_vectors
from hustings.schemas import Table
from hustings.sources.scratch import Scratch
from hustings.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

TEXT_TOPICS = Table(
    "text_topics",
    {
        "first_ad_id": "bigint",
        "ad_count": "bigint",
        "topic": "int",
        "top_words": "string",
    },
    key=("first_ad_id",),
)
TOPICS = Table(
    "topics",
    {
        "topic": "int",
        "top_words": "string",
        "text_count": "bigint",
        "ad_count": "bigint",
    },
    key=("topic",),
)

# Vector size for signed feature hashing, which preserves distances in expectation.
DIMENSIONS = 1 << 14
WORDS_PER_TOPIC = 10


def creative_topics(
    warehouse: Warehouse,
    ads: DataFrame,
    keywords: DataFrame,
    num_topics: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Assign a topic to each distinct ad body with at least one word and write both topic tables.

    Search terms are not used for training. Metrics for their agreement with the topics are
    stored as a warehouse mark named after :data:`TOPICS`.
    """
    with Scratch(warehouse.spark, "topics") as scratch, warehouse.transaction() as txn:
        texts = scratch.keep(distinct_bodies(ads).filter("size(words) > 0"))
        txn.overwrite(TEXT_TOPICS, _cluster_texts(texts, num_topics, seed, scratch))
        assignments = txn.read(TEXT_TOPICS)
        count_exprs = (
            F.count("*").alias("text_count"),
            F.sum("ad_count").alias("ad_count"),
        )
        txn.overwrite(
            TOPICS, assignments.groupBy("topic", "top_words").agg(*count_exprs)
        )
        agreement = keyword_agreement(assignments, ads, keywords).first().asDict()
        txn.set_mark(TOPICS.name, agreement)
    logger.info("agreement of topics with search terms: %s", agreement)
    return warehouse.read(TEXT_TOPICS)


def keyword_agreement(
    assignments: DataFrame, ads: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Return one row of cluster purity metrics for texts matched by exactly one search term.

    ``purity`` is the fraction of texts whose term is the most frequent one in their topic.
    ``baseline`` is the purity of assigning all texts to a single topic.
    """
    single_term_texts = (
        ads.select("id", text_digest("creative_body").alias("body_key"))
        .join(keywords.selectExpr("ad_id AS id", "keyword"), "id", "left")
        .groupBy("body_key")
        .agg(
            F.min("id").alias("first_ad_id"),
            F.expr("IF(min(keyword) = max(keyword), min(keyword), NULL) AS keyword"),
        )
        .filter("keyword IS NOT NULL")
    )
    counts = (
        assignments.join(single_term_texts, "first_ad_id")
        .groupBy("topic", "keyword")
        .count()
    )
    return counts.selectExpr(
        "count",
        "row_number() OVER (PARTITION BY topic ORDER BY count DESC) = 1 AS commonest",
        "sum(count) OVER (PARTITION BY keyword) AS with_term",
    ).selectExpr(
        "coalesce(sum(count), 0) AS texts",
        "sum(count) FILTER (WHERE commonest) / sum(count) AS purity",
        "max(with_term) / sum(count) AS baseline",
    )


def _cluster_texts(
    texts: DataFrame, num_topics: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Add ``topic`` and ``top_words`` by running k-means on the hashed word weights."""
    if texts.isEmpty():
        return texts.selectExpr("*", "NULL AS topic", "NULL AS top_words")
    weights = scratch.keep(_word_weights(texts))
    hashed = weights.groupBy(
        "first_ad_id", F.expr(f"pmod(hash(word), {DIMENSIONS}) AS index")
    )
    entries = hashed.agg(F.expr("sum(weight * sign(xxhash64(word))) AS value"))
    vectors = feature_vectors(entries, "first_ad_id", DIMENSIONS, scratch)
    model = KMeans(k=num_topics, seed=seed, solver="row", predictionCol="topic").fit(
        vectors
    )
    assignments = scratch.keep(model.transform(vectors).drop("features"))
    scores = weights.join(assignments, "first_ad_id").groupBy("topic", "word")
    scores = scores.agg(stable(F.sum("weight")).alias("weight"))
    ranked = top_n_per_group(
        scores, ["topic"], [F.desc("weight"), "word"], WORDS_PER_TOPIC, "rank"
    )
    top_words = F.expr("listagg(word, ' ') WITHIN GROUP (ORDER BY rank) AS top_words")
    topic_words = ranked.groupBy("topic").agg(top_words)
    return skew_safe_join(texts.join(assignments, "first_ad_id"), topic_words, "topic")


def _word_weights(texts: DataFrame) -> DataFrame:
    """Return a modified TF-IDF ``weight`` for each ``word`` of each text, L2-normalized per text.

    Very common words and very rare ones, such as place names, are poor topic indicators. The
    inverse document frequency is therefore scaled by the log document frequency and then
    squared. Weights are never zero.
    """
    term_freq = texts.select("first_ad_id", F.explode("words").alias("word"))
    term_freq = term_freq.groupBy("first_ad_id", "word").count()
    doc_freq = term_freq.groupBy("word").agg(F.count("*").alias("texts"))
    scaled_idf = F.log1p("texts") * F.log((texts.count() + 1) / F.col("texts"))
    l2_norm = F.sqrt(F.sum(F.pow("weight", 2)).over(Window.partitionBy("first_ad_id")))
    return (
        skew_safe_join(term_freq, doc_freq, "word")
        .withColumn("weight", F.col("count") * F.pow(scaled_idf, 2))
        .select("first_ad_id", "word", (F.col("weight") / l2_norm).alias("weight"))
    )
