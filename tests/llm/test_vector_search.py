"""Test bit-sliced vector search against brute-force integer dot products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hustings.llm.bit_slices import BitSlicedIndex
from hustings.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from hustings.llm.vector_search import top_k
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict[int, list[float]], k: int) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    results = []
    for query_id, query in quantized.items():
        scores = {
            vec_id: sum(map(int.__mul__, query, row))
            for vec_id, row in quantized.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("rows", [1, 63, 64, 700])
@pytest.mark.parametrize(("width", "limit"), [(1, 1), (3, 2), (8, 128), (17, 1 << 27)])
def test_index_search_matches_matrix_product(rows, width, limit):
    rng = np.random.default_rng(rows + width)
    vectors = rng.integers(-limit, limit + 1, (rows, width))
    queries = np.vstack(
        [rng.integers(-limit, limit + 1, (20, width)), np.zeros(width, int)]
    )
    query_idx, match_idx, scores = BitSlicedIndex(vectors.astype(float)).search(
        queries.astype(float), 6
    )
    expected = np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :6]
    assert (
        np.sort(match_idx.reshape(expected.shape)).tolist()
        == np.sort(expected).tolist()
    )
    assert scores.tolist() == (queries @ vectors.T)[query_idx, match_idx].tolist()


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, NEAREST_EMBEDDINGS_SQL)
    assert_same_rows(nearest_embeddings(spark, corpus_dir), expected)


def test_ties_are_broken_by_smallest_id_across_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = {
        n - 40: [0.5, 0.5] if n % 3 else rng.normal(size=2).tolist() for n in range(120)
    }
    df = with_clashing_columns(spark.createDataFrame(vectors.items(), VECTORS_SCHEMA))
    actual = top_k(df, df, values_per_block=70).collect()
    assert sorted(map(tuple, actual)) == brute_force_knn(vectors, 5)


def test_invalid_vectors_are_excluded(spark):
    valid = {1: [1.0, -0.001], 2: [2.0], 3: [], 4: [1e12, 3.0, 7.0]}
    invalid = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    df = spark.createDataFrame(
        [*valid.items(), (2, [2.0]), (2, [1.0]), *invalid], VECTORS_SCHEMA
    )
    assert sorted(map(tuple, top_k(df, df).collect())) == brute_force_knn(valid, 5)
    assert top_k(df, df.limit(0)).isEmpty() and top_k(df.limit(0), df).isEmpty()


def test_scores_are_clamped_to_bigint_range(spark):
    df = spark.createDataFrame([(1, [1e30]), (2, [1e30]), (3, [-1.0])], VECTORS_SCHEMA)
    actual = top_k(df.filter("vec_id = 1"), df).collect()
    assert sorted(map(tuple, actual)) == [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))]
