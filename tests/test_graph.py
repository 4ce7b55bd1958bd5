"""Check connected components and shortest paths against BFS on chain, star and random graphs."""

from __future__ import annotations

from collections import defaultdict
from random import Random
from unittest.mock import Mock

from hustings.operators import shortest_paths
from hustings.operators.graph import connected_components
from hustings.operators.shortest_paths import nearest_sources
from hustings.sources.scratch import Scratch
from tests.rows import settings, collect_sorted

SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
}


def make_edges(chain_length: int) -> list[tuple[str, str]]:
    rng = Random(5)
    chain = rng.sample([f"c{n}" for n in range(chain_length)], chain_length)
    edges = {
        (node, f"step{i + offset}") for i, node in enumerate(chain) for offset in (0, 1)
    }
    edges |= {
        (name, "hub") for name in ["", "\uffff", "\U0001d518", *map(str, range(200))]
    }
    edges |= {(f"r{rng.randrange(40)}", f"p{rng.randrange(30)}") for _ in range(55)}
    return sorted(edges)


def distances_from(source: str, edges: list[tuple[str, str]]) -> dict[str, int]:
    hubs_by_node = defaultdict(set)
    nodes_by_hub = defaultdict(set)
    for node, hub in edges:
        hubs_by_node[node].add(hub)
        nodes_by_hub[hub].add(node)
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        hubs = set().union(*(hubs_by_node[node] for node in frontier))
        frontier, hops = (
            set().union(*(nodes_by_hub[hub] for hub in hubs)) - distances.keys(),
            hops + 1,
        )
    return distances


def test_connected_components_match_bfs_with_few_edges_per_task(spark):
    edges = make_edges(chain_length=300)
    root_by_node = {node: min(distances_from(node, edges)) for node in dict(edges)}
    edges_df = spark.createDataFrame(edges, "node string, hub string")
    with Scratch(spark, "test") as scratch, settings(spark, SMALL_TASK_SETTINGS):
        actual = collect_sorted(
            connected_components(edges_df, scratch, batches_per_chunk=1)
        )
    assert actual == sorted(
        (node, root) for node, root in root_by_node.items() if node != root
    )


def test_nearest_sources_match_bfs_in_far_fewer_iterations_than_hops(
    spark, monkeypatch
):
    edges = make_edges(chain_length=500)
    edges += [(f"twig{i}", f"step{i}") for i in range(0, 500, 7)]
    monkeypatch.setattr(
        shortest_paths,
        "_vertices",
        vertices_spy := Mock(wraps=shortest_paths._vertices),
    )
    sources = [
        "c1",
        "c5",
        "\uffff",
        "\U0001d518",
        *(f"r{n}" for n in range(0, 40, 5)),
        "absent",
    ]
    distances = {source: distances_from(source, edges) for source in sources}
    expected = []
    for node in sorted(dict(edges).keys() - set(sources)):
        candidates = [
            (distances[source][node], source)
            for source in sources
            if node in distances[source]
        ]
        if candidates:
            expected.append((node, *reversed(min(candidates))))
    edges_df = spark.createDataFrame(edges, "node string, hub string")
    sources_df = spark.createDataFrame([(source,) for source in sources], "node string")
    with Scratch(spark, "test") as scratch:
        assert (
            collect_sorted(nearest_sources(edges_df, sources_df, scratch)) == expected
        )
    assert vertices_spy.call_count < max(hops for *_, hops in expected) / 5
