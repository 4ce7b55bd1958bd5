"""Segment audiences by k-means clustering of the ads' age and gender distributions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.analytics.audiences import audience_groups, audience_weights
from hustings.operators.relational import skew_safe_join
from hustings.operators.sparse_vectors import feature_vectors
from hustings.schemas import Table
from hustings.sources.scratch import Scratch
from hustings.sources.warehouse import Warehouse, overwrite_table

# Each segment's size and centroid: its mean share of every age and gender group its ads reached.
AUDIENCE_SEGMENTS = Table(
    "audience_segments",
    {
        "segment": "int",
        "ad_count": "bigint",
        "age": "string",
        "gender": "string",
        "mean": "double",
    },
    key=("segment", "age", "gender"),
)


def audience_segments(
    warehouse: Warehouse,
    ads: DataFrame,
    demographics: DataFrame,
    num_segments: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Cluster the ads that have demographic data and store the segment centroids.

    Returns each ad's segment and its distance to that segment's centroid.
    """
    scratch = Scratch(warehouse.spark, "segments")
    funders = ads.selectExpr("id AS ad_id", "funding_entity")
    shares = demographics.filter("percentage > 0").withColumnRenamed(
        "percentage", "weight"
    )
    groups = audience_groups(shares)
    weights = audience_weights(
        shares.join(funders, "ad_id", "left_semi"), groups, "ad_id"
    )
    totals = weights.groupBy("ad_id").agg(F.sum("weight").alias("total"))
    entries = skew_safe_join(weights, totals, "ad_id").withColumn(
        "value", F.expr("weight / total")
    )
    entries = scratch.keep(entries)
    vectors = feature_vectors(entries, "ad_id", groups.count(), scratch)
    if vectors.isEmpty():
        assignments = vectors.withColumn("segment", F.lit(0))
    else:
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        model = KMeans(
            k=num_segments, seed=seed, solver="row", predictionCol="segment"
        ).fit(vectors)
        assignments = scratch.keep(model.transform(vectors).drop("features"))
    entries = entries.join(assignments, "ad_id")
    sizes = assignments.groupBy("segment").agg(F.count("*").alias("ad_count"))
    sums = entries.groupBy(*AUDIENCE_SEGMENTS.key).agg(F.sum("value").alias("sum"))
    centroids = sums.join(sizes, "segment").withColumn("mean", F.expr("sum / ad_count"))
    distances = _centroid_distances(
        entries, overwrite_table(warehouse, AUDIENCE_SEGMENTS, centroids)
    )
    return funders.join(distances, "ad_id")


def _centroid_distances(entries: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute the Euclidean distance from each ad's sparse vector to its segment centroid.

    Groups that the ad did not reach are implicit zeros, so each contributes its squared mean.
    """
    centroid_totals = centroids.groupBy("segment").agg(
        F.expr("count(*) AS all_groups"), F.expr("sum(mean * mean) AS all_means")
    )
    ad_totals = (
        skew_safe_join(entries, centroids, *AUDIENCE_SEGMENTS.key)
        .groupBy("ad_id", "segment")
        .agg(
            F.expr("count(*) AS own_groups"),
            F.expr("sum(mean * mean) AS own_means"),
            F.expr("sum(pow(value - mean, 2)) AS gaps"),
        )
    )
    unreached_sum_sq = (
        "IF(own_groups = all_groups, 0, greatest(all_means - own_means, 0))"
    )
    distance = f"sqrt(gaps + {unreached_sum_sq}) AS distance"
    return skew_safe_join(ad_totals, centroid_totals, "segment").selectExpr(
        "ad_id", "segment", distance
    )
