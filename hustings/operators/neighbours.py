"""K-nearest-neighbour search by cosine similarity, without an all-pairs comparison.

A sample of the points serves as pivots, and each point is assigned to the Voronoi cell of its
nearest pivot. Each point's own cell is searched first. The distance to the k-th neighbour found
there sets a search radius, and only the other cells with a boundary within it are then probed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.operators.relational import skew_safe_join, top_n_per_group
from hustings.sources.scratch import Scratch

# The pivots are sent to every task, so their number is capped.
MAX_PIVOTS = 32_768

# Target number of points per task. Tasks per cell are derived from the average cell size.
POINTS_PER_TASK = 512

_MAX_MATRIX_CELLS = 4_000_000
_ROUNDING_MARGIN = 1e-6

# The maximum Euclidean distance between two unit vectors.
_MAX_DISTANCE = 2.0


def nearest_neighbours(
    points: DataFrame,
    k: int,
    reach: float = 1.0,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``neighbour``, ``rank`` and ``similarity``.

    Args:
        points: Rows with a unique ``name`` and a sparse ``vector`` of unit length.
        reach: The fraction of the radius to search. At 1 the result is exact; 0.4 probes far
            fewer cells and typically still achieves over 90% recall.
    """
    scratch = Scratch(points.sparkSession, "neighbours")
    points = scratch.keep(points)
    num_points = points.count()
    num_cells = min(math.isqrt(num_points) + 1, MAX_PIVOTS)
    sample = (
        points.select("vector")
        .distinct()
        .orderBy(F.xxhash64("vector"))
        .limit(num_cells)
    )
    pivots = sample.toArrow()["vector"].to_numpy()
    tasks_per_cell = num_points // num_cells // points_per_task + 1

    # Index at most k + 1 copies of a vector, which is enough to fill any point's top k.
    indexed = top_n_per_group(points, ["vector"], ["name"], k + 1, "twin")
    indexed = scratch.keep(indexed.withColumn("cell", _nearest_pivot(pivots)))
    same_cell_matches = scratch.keep(_search(indexed, indexed, k, tasks_per_cell))
    kth_similarity = F.when(F.size("similarity") == k, F.array_min("similarity"))
    radius = F.coalesce(reach * F.sqrt(2 - 2 * kth_similarity), F.lit(_MAX_DISTANCE))
    probes = same_cell_matches.withColumn(
        "cell", F.explode(_cells_within_radius(pivots, radius))
    )
    cross_cell_matches = _search(probes, indexed, k, tasks_per_cell)
    matches = same_cell_matches.union(cross_cell_matches).selectExpr(
        "name", "inline(arrays_zip(neighbour, similarity))"
    )

    vector_lookup = indexed.selectExpr(
        "vector", "name AS neighbour", "1D AS similarity"
    )
    duplicate_matches = skew_safe_join(
        points.join(indexed, "name", "left_anti"), vector_lookup, "vector"
    ).drop("vector")
    order = [F.desc("similarity"), "neighbour"]
    return top_n_per_group(
        matches.unionByName(duplicate_matches), ["name"], order, k, "rank"
    )


def _make_cosine_similarity_fn() -> (
    Callable[[Sequence[dict], Sequence[dict]], np.ndarray]
):
    """Build a pairwise cosine similarity function, as a closure so it is serialized with tasks.

    Only dimensions that both lists of vectors use are densified, in chunks to bound memory.
    """

    def cosine_similarity(left: Sequence[dict], right: Sequence[dict]) -> np.ndarray:
        coo_matrices = [
            (
                np.repeat(
                    np.arange(len(vectors)),
                    [len(vector["indices"]) for vector in vectors],
                ),
                np.concatenate([vector["indices"] for vector in vectors]),
                np.concatenate([vector["values"] for vector in vectors]),
            )
            for vectors in (left, right)
        ]
        shared_dimensions = np.intersect1d(coo_matrices[0][1], coo_matrices[1][1])
        dot_products = np.zeros((len(left), len(right)))
        num_chunks = (
            len(shared_dimensions) * max(dot_products.shape) // _MAX_MATRIX_CELLS + 1
        )
        for dimensions in np.array_split(shared_dimensions, num_chunks):
            dense = [
                np.zeros((num_rows, len(dimensions))) for num_rows in dot_products.shape
            ]
            for matrix, (rows, indices, values) in zip(dense, coo_matrices):
                mask = np.isin(indices, dimensions)
                matrix[rows[mask], np.searchsorted(dimensions, indices[mask])] = values[
                    mask
                ]
            dot_products += dense[0] @ dense[1].T
        return dot_products

    return cosine_similarity


def _nearest_pivot(pivots: np.ndarray) -> Column:
    cosine_similarity = _make_cosine_similarity_fn()

    @F.pandas_udf("int")
    def assign_cell(vectors: pd.DataFrame) -> pd.Series:
        points = vectors.to_dict("records")
        chunks = np.array_split(
            points, len(points) * len(pivots) // _MAX_MATRIX_CELLS + 1
        )
        return pd.Series(
            np.concatenate(
                [cosine_similarity(chunk, pivots).argmax(axis=1) for chunk in chunks]
            )
        )

    return assign_cell("vector")


def _cells_within_radius(pivots: np.ndarray, radius: Column) -> Column:
    """Return the other cells whose boundary with a point's own is within ``radius`` of the point."""
    cosine_similarity = _make_cosine_similarity_fn()

    @F.pandas_udf("array<int>")
    def find_cells(
        vectors: pd.DataFrame, cell_ids: pd.Series, radii: pd.Series
    ) -> pd.Series:
        points = np.array(vectors.to_dict("records"))
        cell_ids = cell_ids.to_numpy()
        radii = radii.to_numpy()
        num_chunks = len(points) * len(pivots) // _MAX_MATRIX_CELLS + 1
        nearby_cells = []
        for rows in np.array_split(np.arange(len(points)), num_chunks):
            similarities = cosine_similarity(points[rows], pivots)
            pivot_distances = np.sqrt(
                np.maximum(2 - 2 * cosine_similarity(pivots[cell_ids[rows]], pivots), 0)
            )
            similarity_gap = similarities.max(axis=1, keepdims=True) - similarities
            in_radius = (
                similarity_gap <= radii[rows, None] * pivot_distances + _ROUNDING_MARGIN
            )
            in_radius[np.arange(len(rows)), cell_ids[rows]] = False
            nearby_cells += [np.flatnonzero(row).astype(np.int32) for row in in_radius]
        return pd.Series(nearby_cells)

    return find_cells("vector", "cell", radius)


def _search(
    queries: DataFrame, candidates: DataFrame, k: int, tasks_per_cell: int
) -> DataFrame:
    """Return arrays of the ``k`` nearest candidates within the cell, per query point and cell."""
    cosine_similarity = _make_cosine_similarity_fn()

    def search_cell(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or candidate_pdf.empty:
            return pd.DataFrame()
        names = candidate_pdf["name"].to_numpy()
        vectors = candidate_pdf["vector"].to_numpy()
        self_indices = pd.Index(names).get_indexer(query_pdf["name"])
        neighbours, similarities = [], []
        chunk_size = _MAX_MATRIX_CELLS // len(names) + 1
        for start in range(0, len(query_pdf), chunk_size):
            scores = cosine_similarity(
                query_pdf["vector"].iloc[start : start + chunk_size], vectors
            )
            top_indices = np.argpartition(-scores, min(k, len(names) - 1))[:, : k + 1]
            for row, indices, self_index in zip(
                scores, top_indices, self_indices[start:]
            ):
                indices = indices[indices != self_index][:k]
                neighbours.append(names[indices])
                similarities.append(row[indices].clip(-1, 1))
        return query_pdf.drop(columns="task").assign(
            neighbour=neighbours, similarity=similarities
        )

    def group_by_salted_cell(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.selectExpr("name", "vector", "cell", f"{salt_expr} AS task").groupBy(
            "cell", "task"
        )

    vector_ddl = "vector struct<indices: array<int>, values: array<double>>"
    matches_ddl = "neighbour array<string>, similarity array<double>"
    return (
        group_by_salted_cell(queries, f"pmod(hash(name), {tasks_per_cell})")
        .cogroup(
            group_by_salted_cell(
                candidates, f"explode(sequence(0, {tasks_per_cell - 1}))"
            )
        )
        .applyInPandas(
            search_cell, f"name string, {vector_ddl}, cell int, {matches_ddl}"
        )
    )
