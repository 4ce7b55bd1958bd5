"""Cluster documents into classes of exact and near-duplicates.

Texts are sketched map-side and never shuffled. Texts with the same words become one *node*. Nodes
whose sketches agree on a band share an LSH bucket, and all buckets with the same smallest node id
(their *leader*) form one *candidate group*, which avoids shuffling a node once per band. Any two
near-duplicates in a group end up in the same class, however large the group is: see ``near_links``.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.near_links import BLOCK_WORDS, link_candidate_groups, with_component
from hustings.llm.order_minhash import OrderMinHash, hash_words, symbols, word_parities
from hustings.llm.pinned import MaterializedRows
from hustings.llm.placement import broadcast_if_small, fingerprint
from hustings.llm.words import limit_arrow_batch_size, iter_text_slices
from hustings.operators.relational import skew_safe_join
from hustings.sources.scratch import Scratch, materialize


class _DuplicateGraph(NamedTuple):
    """Nodes, each with the ``key`` of its canonical row, plus links and connected components."""

    nodes: DataFrame
    links: DataFrame
    components: DataFrame


def duplicate_classes(
    documents: DataFrame,
    rule: OrderMinHash = OrderMinHash(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Assign each input row to a duplicate class.

    Returns ``doc_id``, ``fingerprint``, ``class_id``, ``kept``, ``class_size`` and ``n_links``.

    A class is a connected component of near-duplicates. The document with the smallest id is kept
    and provides the class id. ``n_links`` counts the distinct texts verified as near-duplicates of
    a document; pairs already in the same class are not verified. ASCII case, punctuation and
    whitespace are ignored, and texts of any length are compared in full. Texts without words are
    duplicates only if they are equal, and null equals empty.

    Duplicate rows get the same result. Rows that share only an id are different documents,
    distinguished by their text fingerprint, and null ids sort last. Other columns are ignored,
    and an empty input yields no rows.
    """
    with Scratch(documents.sparkSession, "near-duplicates") as scratch:
        corpus = _sketch_documents(documents.select("doc_id", "text"), rule, scratch)
        nodes, links, components = _build_graph(corpus, rule, block_words, scratch)
        labelled_nodes = with_component(nodes, components)
        classes = labelled_nodes.groupBy("component").agg(
            F.min_by("doc_id", "node").alias("class_id"),
            F.min_by("fingerprint", "node").alias("kept_fingerprint"),
            F.sum("copies").alias("class_size"),
        )
        degrees = (
            links.selectExpr("explode(array(node, parent)) AS node")
            .groupBy("node")
            .count()
        )
        node_stats = labelled_nodes.select("digest", "node", "component").join(
            degrees, "node", "left"
        )
        rows = corpus.rows.select("row.doc_id", "fingerprint", "sketch.digest")
        result = skew_safe_join(
            rows, skew_safe_join(node_stats, classes, "component"), "digest"
        ).selectExpr(
            "doc_id",
            "fingerprint",
            "class_id",
            "doc_id <=> class_id AND fingerprint = kept_fingerprint AS kept",
            "class_size",
            "coalesce(count, 0) AS n_links",
        )
        return materialize(result, "duplicate-classes")


def drop_near_duplicates(
    documents: DataFrame, rule: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Deduplicate to one row per class of ``duplicate_classes``, preserving all columns.

    If several rows have the id and text of the kept document, the first is retained. The result
    reads a copy of the documents in the shared directory, and no text is shuffled.
    """
    corpus = _sketch_documents(
        documents, rule, Scratch(documents.sparkSession, "sketched")
    )
    with Scratch(documents.sparkSession, "near-duplicates") as scratch:
        nodes, _, components = _build_graph(corpus, rule, BLOCK_WORDS, scratch)
        canonical_keys = materialize(
            nodes.join(components, "node", "left_anti").select("key"), "keepers"
        )
    return corpus.join(canonical_keys, "row").select("row.*")


def _sketch_documents(
    documents: DataFrame, rule: OrderMinHash, scratch: Scratch
) -> MaterializedRows:
    """Materialize each ``row`` with the ``fingerprint`` of its text and a ``sketch`` of its words."""

    @F.arrow_udf("digest binary, size long, parities binary, bands array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        fields = {"digest": [], "size": [], "parities": [], "bands": []}
        for chunk in iter_text_slices(texts):
            for words in hash_words(chunk):
                fields["digest"].append(xxhash.xxh3_128_digest(words))
                fields["size"].append(len(words))
                fields["parities"].append(word_parities(words))
                fields["bands"].append(rule.band_keys(rule.shingles(words)))
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    limit_arrow_batch_size(documents.sparkSession)
    row = F.struct("*").alias("row")
    return MaterializedRows(
        documents.select(row, fingerprint(), compute_sketches("text").alias("sketch")),
        scratch,
    )


def _build_graph(
    corpus: MaterializedRows, rule: OrderMinHash, block_words: int, scratch: Scratch
) -> _DuplicateGraph:
    nodes = scratch.keep(_build_nodes(corpus))
    memberships = scratch.keep(
        _assign_candidate_groups(corpus, nodes.select("key", "node"), scratch)
    )
    member_texts = corpus.join(memberships.select("key", "node").distinct(), "row.text")
    words = scratch.keep(
        member_texts.select("node", _encode_words("text").alias("words"))
    )
    return _DuplicateGraph(
        nodes,
        *link_candidate_groups(
            memberships.drop("key"), words, rule, block_words, scratch
        ),
    )


def _build_nodes(corpus: MaterializedRows) -> DataFrame:
    """Build one node per ``digest``, with its number of ``copies`` and its canonical row.

    The canonical row is the first by ``doc_id`` (nulls last), fingerprint and key. ``node`` ids
    increase in the same order.
    """
    sort_key = F.expr(
        "struct(row.doc_id IS NULL AS nameless, row.doc_id, fingerprint, key)"
    )
    return (
        corpus.rows.groupBy(F.col("sketch.digest").alias("digest"))
        .agg(F.min(sort_key).alias("oldest"), F.count("*").alias("copies"))
        .orderBy("oldest")
        .select(
            "digest",
            "copies",
            "oldest.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )


def _assign_candidate_groups(
    corpus: MaterializedRows, nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return one row per node and group ``leader``, with their shared band count as ``votes``."""
    entries = corpus.join(nodes, "sketch.bands").select(
        "node", F.explode("bands").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = broadcast_if_small(scratch.keep(buckets.filter("n > 1").drop("n")))
    grouped = skew_safe_join(entries, shared_buckets, "bucket", how="inner").groupBy(
        "node", "leader"
    )
    sketches = corpus.join(nodes, "sketch.size", "sketch.parities")
    memberships = grouped.agg(F.count("*").alias("votes")).join(sketches, "node")
    return memberships.withColumn(
        "home", F.min("leader").over(Window.partitionBy("node"))
    )


def _encode_words(text_col: str) -> Column:
    """Encode the words of a text column as packed ``symbols``."""

    @F.arrow_udf("binary")
    def pack_symbols(texts: pa.Array) -> pa.Array:
        word_hashes = (
            words for chunk in iter_text_slices(texts) for words in hash_words(chunk)
        )
        return pa.array(
            [symbols(words).tobytes() for words in word_hashes], pa.binary()
        )

    return pack_symbols(text_col)
