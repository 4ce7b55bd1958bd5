"""Link all near-duplicates within candidate groups while verifying few pairs by edit distance.

1. Each node is verified against the leader it shares the most bands with. This links most of a
   duplicate cluster of any size with one comparison per text.
2. Nodes in the same subgroup (``party``) need not be compared within a group: they are already in
   one component, or they share a group with a smaller leader, their ``home``. The outliers
   (``stray``), which are outside the largest subgroup, are prefiltered against the whole group by
   their word parities. Parities take a few bits per word and produce no false negatives.
3. Each outlier is verified against its few nearest candidates, and is dropped from its groups if
   it has no more. The rest repeat steps 2 and 3, with eight times as many candidates each round.

Words are shuffled only for verification. Prefiltering is split into tiles of bounded size and costs
O(outliers * nodes), so oversized groups are first pruned of texts with too many unique bigrams.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.order_minhash import (
    OrderMinHash,
    TextSketch,
    find_nearest_candidates,
    within_edit_distance,
)
from hustings.llm.placement import broadcast_if_small
from hustings.operators.graph import components_of_edges
from hustings.operators.relational import (
    repartition_for_compute,
    skew_safe_join,
    get_shuffle_partitions,
    top_n_per_group,
)
from hustings.sources.scratch import Scratch

# A block holds the parities of half a million words, or of five hundred texts if they are short.
BLOCK_WORDS = 1 << 19
# With at least this many outlier blocks, counting bigrams costs less than the prefiltering it saves.
CROWDED_BLOCKS = 16

_LEAST_WEIGHT = 1 << 10
_HEAVY_LOAD = 1 / 8
_CIRCLES_PER_DECK = 1 << 16
_LIKELY_VOTES = 3
_FIRST_PARTNERS = 4
_PAIRS_AT_ONCE = 1 << 16


def link_candidate_groups(
    memberships: DataFrame,
    words: DataFrame,
    rule: OrderMinHash,
    block_words: int,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return verified links from a ``node`` to a smaller ``parent`` id, and their components.

    ``memberships`` has one row per ``node`` and ``leader``, with their ``votes``, the node's
    ``size`` and ``parities``, and its smallest leader as ``home``. ``words`` has the symbols of
    each node.
    """
    likely_matches = memberships.filter(
        f"node != leader AND votes >= {_LIKELY_VOTES}"
    ).groupBy("node")
    pairs = likely_matches.agg(
        F.expr("max_by(leader, struct(votes, -leader)) AS partner")
    )
    links = scratch.keep(_verify_pairs(pairs, words, rule))
    components = broadcast_if_small(components_of_edges(links, scratch))
    active_members = _build_group_blocks(memberships, components, block_words, scratch)
    if not active_members.filter("crowded").isEmpty():
        memberships = _prune_unmatchable_nodes(active_members, words, rule, scratch)
        active_members = _build_group_blocks(
            memberships, components, block_words, scratch
        )
    candidate_limit = _FIRST_PARTNERS
    while True:
        ranked = scratch.keep(
            _rank_candidates(active_members, rule, candidate_limit + 1)
        )
        max_rank = ranked.agg(F.max("rank")).first()[0]
        if max_rank is None:
            return links, components
        new_links = scratch.keep(
            _verify_pairs(ranked.filter(F.col("rank") <= candidate_limit), words, rule)
        )
        if not new_links.isEmpty():
            links = links.union(new_links)
            components = broadcast_if_small(components_of_edges(links, scratch))
        if max_rank <= candidate_limit:
            return links, components
        pending = ranked.filter(F.col("rank") > candidate_limit).selectExpr(
            "node", "true AS open"
        )
        memberships = skew_safe_join(
            active_members, broadcast_if_small(pending), "node"
        ).filter("open OR NOT stray")
        active_members = _build_group_blocks(
            memberships, components, block_words, scratch
        )
        candidate_limit = 8 * candidate_limit


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, identified by its smallest node id."""
    return skew_safe_join(rows, components, "node").withColumn(
        "component", F.coalesce("component", "node")
    )


def assign_tiles_to_tasks(grids: DataFrame) -> DataFrame:
    """Add each group's ``first_task``, from which its tiles are assigned to tasks round-robin.

    Hash partitioning would put several heavy tiles on one task. Instead, heavy groups are assigned
    consecutively by descending ``load``, in shards of bounded size. Each light group forms its own
    shard.
    """
    is_heavy = F.col("load") >= _HEAVY_LOAD
    num_tiles = F.expr("CAST(rows * columns AS BIGINT)")
    num_shards = grids.filter(is_heavy).count() // _CIRCLES_PER_DECK + 1
    shard = F.when(is_heavy, -1 - F.pmod(F.xxhash64("leader"), num_shards)).otherwise(
        F.col("leader")
    )
    offset = (
        F.sum(num_tiles).over(
            Window.partitionBy(shard).orderBy(F.desc("load"), "leader")
        )
        - num_tiles
    )
    return grids.withColumn("first_task", F.hash(shard) + offset)


def _verify_pairs(pairs: DataFrame, words: DataFrame, rule: OrderMinHash) -> DataFrame:
    """Return the distinct pairs of ``node`` and ``partner`` within the edit distance limit."""

    @F.arrow_udf("boolean")
    def are_near_duplicates(left_words: pa.Array, right_words: pa.Array) -> pa.Array:
        results = []
        for pair in zip(left_words, right_words):
            left, right = (
                np.frombuffer(packed.as_py(), np.uint32).tolist() for packed in pair
            )
            max_edits = int(rule.max_edits(np.int64(len(left) + len(right))))
            results.append(within_edit_distance(left, right, max_edits))
        return pa.array(results, pa.bool_())

    pairs = pairs.selectExpr(
        "greatest(node, partner) AS younger", "least(node, partner) AS older"
    )
    endpoints = pairs.distinct().selectExpr(
        "*", "explode(array(younger, older)) AS node"
    )
    partitioned = repartition_for_compute(
        skew_safe_join(endpoints, words, "node", how="inner"), "younger", "older"
    )
    pair_words = partitioned.groupBy("younger", "older").agg(
        F.collect_list("words").alias("words")
    )
    verified = pair_words.filter(
        are_near_duplicates(F.col("words")[0], F.col("words")[1])
    )
    return verified.selectExpr("younger AS node", "older AS parent")


def _build_group_blocks(
    memberships: DataFrame, components: DataFrame, block_words: int, scratch: Scratch
) -> DataFrame:
    """Return the members of groups with more than one subgroup, flagging outliers as ``stray``.

    ``rows`` is the number of blocks needed for a group's outliers, and ``columns`` the number for
    all its nodes. Each tile of this grid has a ``load`` of up to two blocks.
    """
    memberships = with_component(
        memberships.select("leader", "home", "node", "size", "parities"), components
    )
    subgroup_ids = "IF(home = leader, array(component), array(component, -1 - home))"
    block_fraction = (
        f"least(greatest(size, {_LEAST_WEIGHT}), {block_words}) / {block_words}"
    )
    members = memberships.selectExpr(
        "leader", f"explode({subgroup_ids}) AS party", f"{block_fraction} AS blocks"
    )
    subgroup_sizes = members.groupBy("leader", "party").agg(
        F.sum("blocks").alias("blocks")
    )
    total_blocks = "sum(blocks) FILTER (WHERE party >= 0)"
    grids = subgroup_sizes.groupBy("leader").agg(
        F.expr("max_by(party, struct(blocks, -party)) AS largest"),
        F.expr(f"ceil({total_blocks} - max(blocks)) AS rows"),
        F.expr(f"ceil({total_blocks}) AS columns"),
        F.expr(
            f"try_divide({total_blocks} - max(blocks), rows) + {total_blocks} / columns AS load"
        ),
    )
    grids = broadcast_if_small(
        assign_tiles_to_tasks(scratch.keep(grids.filter("rows > 0")))
    )
    flags = {
        "stray": F.expr(f"NOT array_contains({subgroup_ids}, largest)"),
        "crowded": F.col("rows") >= CROWDED_BLOCKS,
    }
    return scratch.keep(
        skew_safe_join(memberships, grids, "leader", how="inner").withColumns(flags)
    )


def _prune_unmatchable_nodes(
    members: DataFrame, words: DataFrame, rule: OrderMinHash, scratch: Scratch
) -> DataFrame:
    """Drop nodes from oversized (``crowded``) groups if they cannot have a near-duplicate there.

    These nodes have more unique bigrams than the edits between near-duplicates could account for.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (
                np.frombuffer(packed.as_py(), np.uint32) for packed in batch["words"]
            )
            bigram_sets = [
                np.unique(text[:-1].astype(np.int64) << 32 | text[1:]) for text in texts
            ]
            node_ids = np.repeat(
                batch["node"].to_numpy(), [len(bigrams) for bigrams in bigram_sets]
            )
            bigrams, first_idx, doc_freqs = np.unique(
                np.concatenate(bigram_sets), return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {"pair": bigrams, "node": node_ids[first_idx], "n": doc_freqs}
            )

    texts = words.join(members.filter("crowded"), "node", "left_semi")
    by_bigram = texts.mapInArrow(
        count_doc_freqs, "pair long, node long, n long"
    ).groupBy("pair")
    unique_bigrams = by_bigram.agg(
        F.min("node").alias("node"), F.sum("n").alias("n")
    ).filter("n = 1")
    unique_counts = broadcast_if_small(
        scratch.keep(unique_bigrams.groupBy("node").agg(F.count("*").alias("own")))
    )
    is_unmatchable = F.col("crowded") & (
        F.col("own") > F.col("size") * rule.max_broken_pairs + 1e-6
    )
    return skew_safe_join(members, unique_counts, "node").filter(
        ~is_unmatchable.eqNullSafe(True)
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate nodes across their group's tiles, placing each tile in its assigned partition.

    Every node is a candidate in each tile of its column. An outlier is also a query (``asks``) in
    each tile of its row.
    """
    tile_coords = """
        inline(concat(
            transform(sequence(0L, rows - 1), row ->
                struct(row, pmod(xxhash64(node), columns) AS column, false AS asks)),
            transform(IF(stray, sequence(0L, columns - 1), array()), column ->
                struct(pmod(xxhash64(node), rows) AS row, column, true AS asks))
        ))
    """
    num_tasks = get_shuffle_partitions(members.sparkSession)
    task_id = F.expr(
        f"CAST(pmod(first_task + row * columns + column, {num_tasks}) AS INT)"
    )
    partitioned = (
        members.selectExpr("*", tile_coords)
        .withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
    )
    return partitioned.select("leader", "row", "column", "asks", *TextSketch._fields)


def _rank_candidates(members: DataFrame, rule: OrderMinHash, count: int) -> DataFrame:
    """Return the ``count`` nearest ``partner`` nodes per outlier ``node``, with their ``rank``."""
    column_names = ["node", "partner", "edits"]

    def prefilter_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, int]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, tile in itertools.groupby(rows, itemgetter(0, 1, 2)):
            queries, candidates = [], []
            for row in tile:
                (queries if row[3] else candidates).append(TextSketch(*row[4:]))
            yield from find_nearest_candidates(queries, candidates, rule, count)

    def iter_pair_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pairs in itertools.batched(prefilter_tiles(batches), _PAIRS_AT_ONCE):
            yield pa.record_batch(list(np.array(pairs, np.int64).T), column_names)

    sorted_tiles = _tiles(members).sortWithinPartitions("leader", "row", "column")
    candidate_pairs = sorted_tiles.mapInArrow(
        iter_pair_batches, ", ".join(f"{name} long" for name in column_names)
    )
    return top_n_per_group(
        candidate_pairs.distinct(), ["node"], ["edits", "partner"], count, "rank"
    )
