"""Test word tokenization in Python and Spark SQL, and deterministic range partitioning."""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hustings.llm.placement import range_bounds, range_index
from hustings.llm.words import (
    BATCH_BYTES_CONFIG_KEY,
    SLICE_BYTES,
    limit_arrow_batch_size,
    tokenize_batch,
    iter_text_slices,
    tokenize_text,
    tokenize_column,
)
from tests.llm.corpus import make_documents, words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZ9 _\n\x00\x7fÉ\u00a0😀"), min_size=1))
def test_batch_tokenization_matches_per_text_tokenization(texts):
    actual = []
    for text_slice in iter_text_slices(pa.array(texts, pa.string()), slice_bytes=16):
        batch = tokenize_batch(text_slice)
        actual += [
            list(tokens)
            for tokens in batch.by_text(np.array(batch.values.to_pylist(), object))
        ]
    assert actual == [[word.encode() for word in words(text)] for text in texts]
    assert actual == [tokenize_text((text or "").encode()) for text in texts]


def test_only_ascii_letters_are_lowercased(spark):
    texts = ["ÉCOLE_İki \u212a9\u00a0x", "", None]
    actual = (
        make_documents(spark, enumerate(texts))
        .select(tokenize_column(F.col("text")))
        .collect()
    )
    assert [row[0] for row in actual] == [words(text) for text in texts]


def test_limits_arrow_batch_size_unless_already_configured(spark):
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, "5m")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "5m"
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    limit_arrow_batch_size(spark)
    texts = spark.range(100, numPartitions=1).selectExpr("repeat('a', 100000) AS text")
    batch_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(row.n for row in batch_sizes.collect()) < 1.1 * SLICE_BYTES


def test_ranges_are_balanced_by_weight_and_independent_of_partitioning(spark):
    ids = spark.range(20_000)
    keys = ids.selectExpr("lpad(id, 5, '0') AS key", "IF(id < 2000, 9, 1) AS weight")
    bounds = range_bounds(keys, 3_600)
    assert bounds == range_bounds(keys.repartition(3), 3_600)
    result = keys.withColumn("range", range_index(F.col("key"), bounds)).toPandas()
    assert list(result["range"]) == [
        bisect.bisect_right(bounds, key) for key in result["key"]
    ]
    assert result.groupby("range")["weight"].sum().max() < 2 * 3_600
