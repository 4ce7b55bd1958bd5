"""Rank all documents for each search item by exact BM25, using integer scores.

1. Each document is reduced map-side to a bag of words: its term frequencies for the terms that
   occur in any item. Texts are never shuffled.
2. Documents with the same bag and length norm get the same score for every item, so they form one
   equivalence class. They are grouped by hash and by the bag itself, so collisions are harmless.
3. Each class is scored once against all items, and each task keeps its top classes per item.
4. The top classes across all tasks are expanded into their member documents, by ascending id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.words import (
    limit_arrow_batch_size,
    tokenize_batch,
    iter_text_slices,
    tokenize_column,
)
from hustings.operators.relational import (
    repartition_for_compute,
    top_n_per_group,
    union_by_name,
)
from hustings.sources.scratch import Scratch, materialize

# Items are sent to every task in blocks of about this size. Each block costs one document scan.
ITEM_BLOCK_BYTES = 32 << 20

_POSTING_BYTES = 24
_CELLS_AT_ONCE = 1 << 22
_BAG_ENTRY = np.dtype([("term", "<u4"), ("tf", "<u4")])


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: ``k1`` in tenths and ``b`` in hundredths."""

    k1_tenths: int = 12
    b_percent: int = 75

    def term_weights(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Compute each term's IDF, in integer thousandths, from its document frequency."""
        ratios = (2.0 * num_docs + 2) / (2.0 * doc_freqs + 1)
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def length_norm(self, length: str, num_docs: int, total_length: int) -> Column:
        """Return the length norm: 100 for a document of average ``length``, higher if longer."""
        scaled = f"CAST({length} AS DECIMAL(18)) * {self.b_percent * num_docs}"
        return 100 - self.b_percent + F.expr(f"{scaled} DIV {total_length}")

    def saturation(self, tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation, in millionths of the term's weight."""
        return 1_000_000_000 * tf // (1000 * tf + self.k1_tenths * norm)


@dataclass(frozen=True)
class _ItemBlock:
    """Inverted index of a block of items.

    Term ``t`` occurs in the items ``ids[holders[starts[t] : starts[t + 1]]]``.
    """

    ids: pa.Array
    terms: pa.Array
    starts: np.ndarray
    holders: np.ndarray


def search(
    documents: DataFrame,
    items: DataFrame,
    k: int,
    scoring: Bm25Params = Bm25Params(),
    item_block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents per item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Texts of any length are tokenized in full, and each term counts once per item. Ranks start at 1.
    Only positive scores are returned, with ties broken by ascending ``doc_id``, nulls last. A null
    or empty text has no terms: such a document is excluded from the corpus statistics and such an
    item has no results.

    Duplicate documents are counted and returned separately. Rows with the same ``item_id``,
    including null, form one item. Other columns are ignored. If either input is empty, so is the
    result.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    id_type = items.schema["item_id"].dataType.simpleString()
    hit_schema = f"item_id {id_type}, score long, first_id long, members array<long>"
    with Scratch(spark, "search") as scratch:
        hits = [spark.createDataFrame([], hit_schema).limit(0)]
        for block in _item_blocks(items, item_block_bytes):
            bags = scratch.keep(_build_term_bags(texts, block.terms))
            num_docs, total_length, doc_freqs = _compute_corpus_stats(
                bags, len(block.terms)
            )
            norm = scoring.length_norm("length", num_docs, max(total_length, 1))
            weights = scoring.term_weights(doc_freqs, num_docs)
            classes = _group_equivalent_documents(bags.withColumn("norm", norm), k)
            hits.append(_top_k_classes(classes, block, weights, scoring, k, hit_schema))
        return materialize(
            _expand_to_documents(union_by_name(*hits), k), "search-results"
        )


def _item_blocks(items: DataFrame, block_bytes: int) -> Iterator[_ItemBlock]:
    terms = F.explode(F.array_distinct(tokenize_column(F.col("text"))))
    postings = items.select("item_id", terms.alias("term"))
    total_bytes = (
        postings.agg(F.sum(F.octet_length("term") + _POSTING_BYTES)).first()[0] or 0
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for i in range(num_blocks):
        block = (
            postings.filter(F.pmod(F.xxhash64("item_id"), num_blocks) == i)
            .distinct()
            .toArrow()
        )
        if block.num_rows:
            ids = (
                block["item_id"]
                .combine_chunks()
                .dictionary_encode(null_encoding="encode")
            )
            words = (
                block["term"]
                .combine_chunks()
                .cast(pa.large_binary())
                .dictionary_encode()
            )
            term_ids = words.indices.to_numpy()
            offsets = np.append(0, np.bincount(term_ids).cumsum())
            item_indices = ids.indices.to_numpy()[np.argsort(term_ids)]
            yield _ItemBlock(ids.dictionary, words.dictionary, offsets, item_indices)


def _build_term_bags(texts: DataFrame, terms: pa.Array) -> DataFrame:
    """Compute each document's ``length`` in words and its ``bag`` of ``terms``, in term order."""

    def count_terms(chunk: Sequence[bytes]) -> Iterator[tuple[int, bytes]]:
        words = tokenize_batch(chunk)
        lengths = np.diff(words.bounds, prepend=0, append=len(words.values))
        term_ids = pc.index_in(words.values, terms).fill_null(-1).to_numpy()
        cells = np.repeat(np.arange(len(chunk)) * len(terms), lengths) + term_ids
        cells, counts = np.unique(cells[term_ids >= 0], return_counts=True)
        entries = np.empty(len(cells), _BAG_ENTRY)
        entries["term"], entries["tf"] = cells % len(terms), counts
        bags = np.split(
            entries, np.searchsorted(cells, np.arange(1, len(chunk)) * len(terms))
        )
        return zip(lengths.tolist(), map(np.ndarray.tobytes, bags))

    @F.arrow_udf("length long, bag binary")
    def build_bags(batch: pa.Array) -> pa.Array:
        rows = [row for chunk in iter_text_slices(batch) for row in count_terms(chunk)]
        return pa.array(rows, pa.struct({"length": pa.int64(), "bag": pa.binary()}))

    return texts.select("doc_id", build_bags("text").alias("found")).select(
        "doc_id", "found.*"
    )


def _compute_corpus_stats(
    bags: DataFrame, num_terms: int
) -> tuple[int, int, np.ndarray]:
    """Return the number of documents with words, their total length and document frequencies."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_terms + 2, np.int64)
        for batch in batches:
            lengths = batch["length"].to_numpy()
            counts[:num_terms] += np.bincount(
                _flatten_bags(batch["bag"])[0]["term"], minlength=num_terms
            )
            counts[num_terms:] += np.count_nonzero(lengths), lengths.sum()
        nonzero_slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": nonzero_slots, "n": counts[nonzero_slots]})

    partial_counts = bags.select("length", "bag").mapInArrow(
        count_partition, "slot long, n long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(num_terms + 2, np.int64)
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    return int(counts[num_terms]), int(counts[num_terms + 1]), counts[:num_terms]


def _group_equivalent_documents(bags: DataFrame, k: int) -> DataFrame:
    """Group documents by ``bag`` and ``norm``, keeping the ``k`` smallest ids as ``members``.

    These ids outrank all other members for every item. The rest are dropped before the shuffle, so
    each task emits at most ``k`` rows per class, however large the class is.
    """
    group_keys = ["digest", "norm", "bag"]
    hashed = bags.filter("length(bag) > 0").withColumn(
        "digest", F.xxhash64("norm", "bag")
    )
    top_members = top_n_per_group(
        hashed, group_keys, [F.asc_nulls_last("doc_id")], k, "place"
    )
    members = F.sort_array(F.collect_list(F.struct("place", "doc_id")))["doc_id"]
    classes = top_members.groupBy(*group_keys).agg(members.alias("members"))
    first_id = F.coalesce(F.col("members")[0], F.lit((1 << 63) - 1)).alias("first_id")
    return repartition_for_compute(classes, "digest").select(
        "norm", "bag", first_id, "members"
    )


def _top_k_classes(
    classes: DataFrame,
    items: _ItemBlock,
    weights: np.ndarray,
    scoring: Bm25Params,
    k: int,
    columns: str,
) -> DataFrame:
    """Select the top ``k`` classes per partition and item, ranked by their first members.

    No member of any other class can reach the top ``k``, as these first members all outrank it.
    """
    step = max(_CELLS_AT_ONCE // len(items.holders), 1)

    def select_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = []
        thresholds = np.ones(len(items.ids), np.int64)
        for chunk in (
            batch.slice(i, step)
            for batch in batches
            for i in range(0, len(batch), step)
        ):
            scores = _scores(chunk, items, weights, scoring)
            rows, item_idx = np.nonzero(scores >= thresholds)
            class_cols = {
                name: chunk[name].take(rows) for name in ("first_id", "members")
            }
            hits.append(
                pa.table(
                    {"item_id": item_idx, "score": scores[rows, item_idx], **class_cols}
                )
            )
            if sum(map(len, hits)) > 2 * k * len(thresholds):
                hits = [_top_k_hits(hits, k, thresholds)]
        if hits:
            top_k = _top_k_hits(hits, k, thresholds)
            yield from top_k.set_column(
                0, "item_id", items.ids.take(top_k["item_id"])
            ).to_batches()

    return classes.mapInArrow(select_top_k, columns)


def _scores(
    classes: pa.RecordBatch, items: _ItemBlock, weights: np.ndarray, scoring: Bm25Params
) -> np.ndarray:
    """Compute the class-by-item score matrix.

    Each bag entry is scored once and added to every item that contains its term.
    """
    entries, rows = _flatten_bags(classes["bag"])
    terms = entries["term"]
    tf = entries["tf"].astype(np.int64)
    term_scores = weights[terms] * scoring.saturation(
        tf, classes["norm"].to_numpy()[rows]
    )
    fanout = np.diff(items.starts)[terms]
    postings = np.repeat(
        items.starts[terms] - (fanout.cumsum() - fanout), fanout
    ) + np.arange(fanout.sum())
    scores = np.zeros(len(classes) * len(items.ids), np.int64)
    cells = np.repeat(rows * len(items.ids), fanout) + items.holders[postings]
    np.add.at(scores, cells, np.repeat(term_scores, fanout))
    return scores.reshape(len(classes), -1)


def _top_k_hits(hits: Sequence[pa.Table], k: int, thresholds: np.ndarray) -> pa.Table:
    """Return each item's top ``k`` hits, updating ``thresholds`` in place with its k-th score."""
    order = [
        ("item_id", "ascending"),
        ("score", "descending"),
        ("first_id", "ascending"),
    ]
    ranked = pa.concat_tables(hits).sort_by(order)
    item_idx = ranked["item_id"].to_numpy()
    ranks = np.arange(len(item_idx)) - np.searchsorted(item_idx, item_idx)
    thresholds[item_idx[ranks == k - 1]] = ranked["score"].to_numpy()[ranks == k - 1]
    return ranked.filter(ranks < k)


def _flatten_bags(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated entries of all bags and the row index of each entry."""
    sizes = pc.binary_length(bags).to_numpy() // _BAG_ENTRY.itemsize
    entries = np.frombuffer(b"".join(bags.to_pylist()), _BAG_ENTRY)
    return entries, np.repeat(np.arange(len(bags)), sizes)


def _expand_to_documents(hits: DataFrame, k: int) -> DataFrame:
    top_classes = top_n_per_group(
        hits, ["item_id"], [F.desc("score"), "first_id"], k, "place"
    )
    members = top_classes.select(
        "item_id", "score", F.explode("members").alias("doc_id")
    )
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = top_n_per_group(members, ["item_id"], order, k, "rank")
    return ranked.select("item_id", "rank", "doc_id", "score")
