"""Tests that skew-safe operators return the same results as their standard Spark equivalents."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hustings.operators.relational import (
    skew_safe_join,
    with_global_row_number,
    with_lag_columns,
)
from hustings.operators.sparse_vectors import sparse_vectors
from hustings.operators.versions import number_versions
from hustings.sources.archive import ARRIVAL_ORDER
from tests.comparison import assert_same_rows
from tests.rows import settings, collect_sorted


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed sightings in which one ad has a third of the rows and some values are null."""
    return spark.range(600).selectExpr(
        "id div 200 AS batch_id",
        "id div 4 % 50 AS response_id",
        "int(id % 4) AS list_pos",
        "timestamp_seconds(id * 37 % 101) AS captured_at",
        "nullif(id * 7 % 11, 3) AS value",
        "IF(id % 3 = 0, 0, id % 47) AS id",
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_with_lag_columns_matches_window_lag(spark, skewed, block_size):
    block = F.expr(f"struct(batch_id, response_id div {block_size})")
    seeds = spark.range(-5, 5).selectExpr("id", "id + 100 AS value")
    result = with_lag_columns(skewed, "id", ARRIVAL_ORDER, block, ["value"], seeds)
    lag = F.lag("value").over(Window.partitionBy("id").orderBy(*ARRIVAL_ORDER))
    seeded = skewed.unionByName(seeds, allowMissingColumns=True)
    expected = seeded.withColumn("previous_value", lag).filter("batch_id IS NOT NULL")
    assert_same_rows(result, expected)


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_versions_are_numbered_across_blocks(skewed, block_size):
    ad_window = Window.partitionBy("id").orderBy(*ARRIVAL_ORDER)
    expected = skewed.withColumn(
        "version_no", F.row_number().over(ad_window)
    ).withColumn("superseded_at", F.lead("captured_at").over(ad_window))
    assert_same_rows(
        number_versions(skewed, block_size).select(expected.columns), expected
    )


def test_global_row_number_is_consecutive_across_range_partitions(spark, skewed):
    order_by = ["value", *ARRIVAL_ORDER]
    expected = skewed.select(
        F.row_number().over(Window.orderBy(*order_by)).cast("bigint"), "*"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_sorted(
            with_global_row_number(skewed, order_by, "number")
        ) == collect_sorted(expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_safe_join_matches_standard_join_with_null_keys(skewed, how):
    lookup_df = skewed.filter("value IS DISTINCT FROM 5").groupBy("value").count()
    result = skew_safe_join(skewed, lookup_df, "value", how=how)
    assert_same_rows(
        result, skewed.join(lookup_df, "value", how).select(result.columns)
    )


def test_sparse_vectors_support_high_dimensionality_with_sorted_indices(spark):
    entries = spark.range(6000).selectExpr(
        "id % 2 AS key", "5999 - id AS index", "id AS value"
    )
    vectors = dict(sparse_vectors(entries, "key").collect())
    assert vectors[1]["indices"] == list(range(0, 6000, 2))
    assert vectors[1]["values"] == list(range(5999, 0, -2))
