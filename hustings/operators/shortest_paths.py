"""Multi-source shortest paths in a bipartite graph of nodes linked through shared hubs.

Each iteration propagates every vertex's best known route to its neighbours. It also contracts some
vertices of degree at most two, connecting their neighbours with a shortcut edge, so chains and
trees shrink by a constant factor per iteration (Miller and Reif, "Parallel Tree Contraction and
Its Application", 1985). Once the routes converge, the vertices are restored in reverse order.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.relational import skew_safe_join, union_by_name
from hustings.sources.scratch import Scratch

# Extends a route by one edge. Routes are ordered by length, then by source name.
_ONWARD = "struct(route.steps + length AS steps, route.source AS source) AS route"


def nearest_sources(
    links: DataFrame, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` per reachable non-source node.

    ``links`` has one row per distinct ``node`` and ``hub``. Ties go to the smallest source.
    """
    shared_hubs = links.groupBy("hub").count().filter("count > 1")
    edges = skew_safe_join(links, shared_hubs, "hub", how="left_semi").selectExpr(
        "stack(2, 'n' || node, 'h' || hub, 'h' || hub, 'n' || node) AS (vertex, other)",
        "1 AS length",
    )
    edges = scratch.keep(edges)
    offers = sources.selectExpr(
        "'n' || node AS vertex",
        "struct(0 AS steps, node AS source) AS route",
        "false AS held",
    )
    contracted_batches = []
    for iteration in itertools.count():
        vertices = scratch.keep(_vertices(edges, offers, seed=iteration))
        if vertices.filter("improved").isEmpty():
            break
        contracted_batches.append(vertices.filter("leaves"))
        edges = scratch.keep(_contract_vertices(edges, contracted_batches[-1]))
        retained = vertices.filter("NOT leaves AND route IS NOT NULL").select(
            "vertex", "route"
        )
        removed_edges = _incident_edges(
            contracted_batches[-1].filter("route IS NOT NULL")
        )
        messages = union_by_name(
            skew_safe_join(edges, retained, "vertex", how="inner"), removed_edges
        )
        offers = retained.selectExpr("*", "true AS held").union(
            messages.selectExpr("other", _ONWARD, "false")
        )
    routes = vertices.select("vertex", "route").dropna()
    for batch in reversed(contracted_batches):
        batch_edges = _incident_edges(batch.drop("route"))
        reached = skew_safe_join(
            batch_edges, routes.toDF("other", "route"), "other", how="inner"
        )
        candidates = reached.selectExpr("vertex", _ONWARD).union(
            batch.select("vertex", "route")
        )
        best_routes = candidates.groupBy("vertex").agg(F.min("route").alias("route"))
        routes = routes.union(scratch.keep(best_routes.dropna()))
    return routes.filter("startswith(vertex, 'n') AND route.steps > 0").selectExpr(
        "substr(vertex, 2) AS node", "route.source", "int(route.steps / 2) AS hops"
    )


def _vertices(edges: DataFrame, offers: DataFrame, seed: int) -> DataFrame:
    """Return each vertex's best candidate route from ``offers`` and up to two of its edges.

    ``leaves`` flags the vertices to contract. Adjacent vertices are never both flagged.
    """
    edge = F.when(F.col("other").isNotNull(), F.struct("other", "length"))
    priority = f"xxhash64({seed}, {{}})".format
    is_local_min = f"{priority('vertex')} < least({priority('first.other')}, {priority('last.other')})"
    return (
        union_by_name(edges, offers)
        .groupBy("vertex")
        .agg(
            F.min("route").alias("route"),
            F.expr(
                "min(route) IS DISTINCT FROM min(IF(held, route, NULL)) AS improved"
            ),
            F.count("other").alias("degree"),
            F.min(edge).alias("first"),
            F.max(edge).alias("last"),
        )
        .withColumn("leaves", F.expr(f"degree = 0 OR degree <= 2 AND {is_local_min}"))
    )


def _incident_edges(vertices: DataFrame) -> DataFrame:
    return vertices.selectExpr("*", "inline(slice(array(first, last), 1, int(degree)))")


def _contract_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Replace the edges of ``vertices`` with shortcuts. Length 0 marks an edge for deletion."""
    tombstones = _incident_edges(vertices).selectExpr("vertex", "other", "0 AS length")
    shortcuts = vertices.filter("degree = 2").selectExpr(
        "first.other", "last.other", "first.length + last.length"
    )
    both_directions = "stack(2, vertex, other, other, vertex) AS (a, b)"
    merged = edges.union(
        tombstones.union(shortcuts).selectExpr(both_directions, "length")
    )
    shortest = merged.groupBy("vertex", "other").agg(F.min("length").alias("length"))
    return shortest.filter("length > 0")
