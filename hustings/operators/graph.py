"""Connected components of a graph whose nodes are linked through shared hubs.

The input has one row per distinct ``node`` and ``hub`` pair. Nodes that share a hub are never
joined pairwise, so the cost stays linear even for a hub with millions of nodes. Each iteration
is checkpointed to shared storage, which truncates its lineage and protects against executor loss.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.relational import skew_safe_join
from hustings.sources.scratch import Scratch

# With Spark's default batch size, a task holds at most a million edges at a time.
BATCHES_PER_CHUNK = 100


def connected_components(
    links: DataFrame, scratch: Scratch, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Return each node's ``component``, identified by its smallest node. That root gets no row."""
    hub_parents = links.groupBy("hub").agg(F.min("node").alias("parent"))
    edges = skew_safe_join(links, hub_parents, "hub", how="inner").where(
        "node != parent"
    )
    return components_of_edges(edges, scratch, batches_per_chunk)


def components_of_edges(
    edges: DataFrame, scratch: Scratch, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Compute connected components for edges that point from a ``node`` to a smaller ``parent``.

    Each iteration repoints every edge to its parent's smallest parent, and then each task
    contracts the edges in its partition into stars. Paths shrink by at least half per iteration
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    while True:
        edges = scratch.keep(_contract_within_partitions(edges, batches_per_chunk))
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        grandparents = edges.groupBy(F.col("node").alias("via")).agg(
            F.min("parent").alias("up")
        )
        edges = skew_safe_join(
            edges.withColumnRenamed("parent", "via"), grandparents, "via"
        ).selectExpr("node", "coalesce(up, via) AS parent")


def _contract_within_partitions(edges: DataFrame, batches_per_chunk: int) -> DataFrame:
    def contract_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in itertools.batched(batches, batches_per_chunk):
            endpoints, nodes = pd.factorize(
                pd.concat(chunk).to_numpy().ravel(), sort=True
            )
            endpoints = endpoints.reshape(-1, 2)
            root = np.arange(len(nodes))
            while (root[endpoints[:, 0]] != root[endpoints[:, 1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=1), root[endpoints].min(axis=1)
                )
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = root != np.arange(len(nodes))
            yield pd.DataFrame({"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]})

    by_node = edges.select("node", "parent").hint("rebalance", "node")
    return by_node.sortWithinPartitions("node").mapInPandas(
        contract_edges, by_node.schema
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (name, has_parent)"
    )
    not_converged = F.expr("any(has_parent) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("name").agg(not_converged).where("unsettled").isEmpty()
