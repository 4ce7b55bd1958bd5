"""Exact top-k search by inner product over quantised vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.bit_slices import BitSlicedIndex
from hustings.operators.relational import (
    repartition_for_compute,
    get_shuffle_partitions,
    top_n_per_group,
)
from hustings.sources.scratch import materialize

# Approximate number of vector components a task holds per side, and indexes at a time.
VALUES_PER_BLOCK = 1 << 23
VALUES_PER_SEGMENT = 1 << 19

_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    exclude_self: bool = True,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x``
    is quantised to ``floor(scale * x)``, and the score is the integer inner product. Ties go to the
    smaller id, and ``exclude_self`` skips the vector with the same id as the query.

    Each pair of query block and vector block forms a tile, which is searched independently with a
    bit-sliced index and emits only its top candidates. Neither side is broadcast.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids
    keep the lexicographically greatest vector. Shorter vectors are zero-padded. Scores outside the
    bigint range are clamped, and their relative order is unspecified. Vectors of any dimension are
    scored in full. If either input is empty, so is the result.
    """
    queries = _prepare_vectors(queries, scale)
    vectors = _prepare_vectors(vectors, scale)
    stats_exprs = ("count(*)", "coalesce(max(size(embedding)), 0)")
    query_count, query_dim = queries.selectExpr(*stats_exprs).first()
    vector_count, vector_dim = vectors.selectExpr(*stats_exprs).first()
    dim = max(min(query_dim, vector_dim), 1)
    num_query_blocks = max(math.ceil(query_count * dim / values_per_block), 1)
    num_segments = math.ceil(vector_count * dim / VALUES_PER_SEGMENT)
    num_vector_blocks = max(
        math.ceil(vector_count * dim / values_per_block),
        min(
            num_segments,
            get_shuffle_partitions(vectors.sparkSession) // num_query_blocks,
        ),
        1,
    )
    tiled_queries_df = _replicate_across_blocks(
        queries, num_query_blocks, num_vector_blocks
    ).selectExpr(
        f"own * {num_vector_blocks} + other AS tile",
        "vec_id",
        "embedding",
        "true AS is_query",
    )
    tiled_vectors_df = _replicate_across_blocks(
        vectors, num_vector_blocks, num_query_blocks
    ).selectExpr(
        f"other * {num_vector_blocks}L + own AS tile",
        "vec_id",
        "embedding",
        "false AS is_query",
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k + exclude_self, dim, scale)

    candidates_df = (
        repartition_for_compute(tiled_queries_df.union(tiled_vectors_df), "tile")
        .groupBy("tile")
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    if exclude_self:
        candidates_df = candidates_df.filter("query_id != vec_id")
    ranked_df = top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, scale: float) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.abs(x.cast("double") * scale) < math.inf
    )
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite)
    grouped_by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return materialize(
        grouped_by_id.agg(F.max("embedding").alias("embedding")), "vectors"
    )


def _replicate_across_blocks(
    df: DataFrame, num_blocks: int, num_other_blocks: int
) -> DataFrame:
    """Hash each row to its ``own`` block and replicate it for every block of the ``other`` side."""
    return df.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {num_blocks}) AS own",
        f"explode(sequence(0, {num_other_blocks - 1})) AS other",
    )


def _search_tile(
    tile: pa.Table, num_candidates: int, dim: int, scale: float
) -> pa.Table:
    queries = tile.filter(tile["is_query"])
    if not len(queries):
        return _RESULT_SCHEMA.empty_table()
    vectors = tile.filter(pc.invert(tile["is_query"])).sort_by("vec_id")
    query_matrix = _to_quantised_matrix(queries, dim, scale)
    segment_size = max(VALUES_PER_SEGMENT // dim, 64)
    result_batches = []
    for offset in range(0, len(vectors), segment_size):
        segment = vectors.slice(offset, segment_size)
        index = BitSlicedIndex(_to_quantised_matrix(segment, dim, scale))
        query_indices, vector_indices, scores = index.search(
            query_matrix, num_candidates
        )
        ids = [
            queries["vec_id"].to_numpy()[query_indices],
            segment["vec_id"].to_numpy()[vector_indices],
        ]
        result_batches.append(pa.record_batch([*ids, scores], schema=_RESULT_SCHEMA))
    return pa.Table.from_batches(result_batches, _RESULT_SCHEMA)


def _to_quantised_matrix(table: pa.Table, dim: int, scale: float) -> np.ndarray:
    """Quantise embeddings into a matrix, zero-padded or truncated to ``dim`` columns.

    Truncation is safe because the extra components would only be multiplied by zero.
    """
    vectors = table["embedding"].combine_chunks()
    if pc.max(vectors.value_lengths()).as_py() > dim:
        vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(table), dim))
    has_value = np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return np.floor(matrix * scale)
