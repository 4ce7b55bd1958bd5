"""Detect and remove benchmark contamination in training documents."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hustings.llm.placement import fingerprint, same_document
from hustings.llm.suffix_automaton import SuffixAutomaton
from hustings.llm.words import (
    limit_arrow_batch_size,
    tokenize_batch,
    iter_text_slices,
    tokenize_text,
    word_offsets,
)
from hustings.sources.scratch import materialize

WINDOW = 13
MAX_COVERAGE = Fraction(1, 20)
# An automaton built from this much benchmark text uses about 300 MB per task.
AUTOMATON_BYTES = 4 << 20
# Placeholder for a removed span. It counts as a word, so no window can match across it.
GAP_MARKER = "[…]"

_FINDINGS_SCHEMA = "spans array<struct<start: long, end: long>>, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_coverage: Fraction = MAX_COVERAGE,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Find the spans each document shares with the ``text`` of any ``item_id`` in ``benchmark``.

    A word matches if it lies in a sequence of at least ``window`` words from an item, or in a full
    occurrence of a shorter item. The output columns are ``doc_id``, ``n_words``, ``n_hit``, the
    half-open ``spans`` of matched words, the sorted ``item_ids`` as strings, ``clean_text`` with
    each span replaced by ``GAP_MARKER``, and ``contaminated``, which is true when there are matched
    words and they cover at least ``max_coverage`` of the document's words.

    Documents are streamed through a suffix automaton within their input partitions. A benchmark
    larger than ``automaton_bytes`` is split into shards of at most that size, excluding each
    shard's largest item, and requires one pass per shard.

    Null texts on either side are treated as empty. Items with a null id still match but are omitted
    from ``item_ids``. Duplicate rows and rows with a null ``doc_id`` are preserved, and other
    columns are ignored. Texts are never truncated. Empty input gives empty output, and an empty
    benchmark matches nothing.
    """
    scanned = _scan_documents(
        documents.select("doc_id", "text"), benchmark, window, automaton_bytes
    )
    return scanned.select(
        "document.doc_id",
        "scan.n_words",
        "scan.n_hit",
        "scan.spans",
        "scan.item_ids",
        F.expr("coalesce(CAST(scan.cut_text AS STRING), document.text) AS clean_text"),
        _is_contaminated(max_coverage).alias("contaminated"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_coverage: Fraction = MAX_COVERAGE,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and remove matched spans from the rest.

    If an ``n_chars`` column exists, it is recomputed for rows that had a span removed. Everything
    else is unchanged, including null texts and duplicate rows.
    """
    scanned = _scan_documents(documents, benchmark, window, automaton_bytes)
    clean_text = F.col("scan.cut_text").cast("string")
    document = F.col("document").withField(
        "text", F.coalesce(clean_text, "document.text")
    )
    if "n_chars" in documents.columns:
        length = F.length(clean_text).cast(documents.schema["n_chars"].dataType)
        document = document.withField("n_chars", F.coalesce(length, "document.n_chars"))
    return (
        scanned.where(~_is_contaminated(max_coverage))
        .select(document.alias("d"))
        .select("d.*")
    )


def _is_contaminated(max_coverage: Fraction) -> Column:
    numerator, denominator = max_coverage.as_integer_ratio()
    return F.expr(
        f"scan.n_hit > 0 AND scan.n_hit * {denominator} >= scan.n_words * {numerator}"
    )


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return each row as a ``document`` struct with its ``scan`` result for the full benchmark."""
    limit_arrow_batch_size(documents.sparkSession)
    nested_df = documents.select(F.struct("*").alias("document"))
    doc_id = F.col("document.doc_id")
    text = F.col("document.text")
    *leading_shards, last_shard = _split_benchmark(benchmark, shard_bytes)
    scan_input = nested_df.withColumn(
        "earlier", F.lit(None).cast(f"struct<{_FINDINGS_SCHEMA}>")
    )
    for shard in leading_shards:
        matched = scan_input.withColumn(
            "scan", _build_scan_column(shard, window)
        ).where("scan.n_hit > 0")
        findings = F.struct("scan.spans", "scan.item_ids").alias("earlier")
        hits = materialize(
            matched.select(doc_id, fingerprint(text), findings).distinct(), "hits"
        )
        scan_input = nested_df.join(hits, same_document(doc_id, text, hits), "left")
    return scan_input.select(
        "document", _build_scan_column(last_shard, window).alias("scan")
    )


def _split_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition items into shards that fit ``shard_bytes``, excluding their largest item."""
    items = benchmark.selectExpr(
        "CAST(item_id AS STRING) AS name", "CAST(coalesce(text, '') AS BINARY) AS text"
    ).distinct()
    num_shards = 1
    while True:
        sharded = items.withColumn(
            "part", F.pmod(F.xxhash64("name", "text"), F.lit(num_shards))
        )
        size = F.expr("sum(length(text)) - max(length(text))")
        sizes = dict(sharded.groupBy("part").agg(size).collect()) or {0: 0}
        if max(sizes.values()) <= shard_bytes:
            return [
                sharded.where(F.col("part") == shard_id) for shard_id in sorted(sizes)
            ]
        num_shards = math.ceil(1.1 * num_shards * max(sizes.values()) / shard_bytes)


def _build_scan_column(items: DataFrame, window: int) -> Column:
    """Build a column that scans a document against one shard and merges in ``earlier`` matches."""
    tokenized_items = (
        (item.name, tokenize_text(bytes(item.text))) for item in items.collect()
    )
    automaton = SuffixAutomaton(tokenized_items, window)
    schema = StructType.fromDDL(
        f"n_words long, n_hit long, {_FINDINGS_SCHEMA}, cut_text binary"
    )
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def scan(texts: pa.Array, prior_findings: pa.Array) -> pa.Array:
        return pa.array(
            _scan_texts(automaton, texts, iter(prior_findings.to_pylist())), arrow_type
        )

    # Mark the UDF nondeterministic, or Spark evaluates it for both the filter and the projection.
    return scan.asNondeterministic()("document.text", "earlier")


def _scan_texts(
    automaton: SuffixAutomaton, texts: pa.Array, prior_findings: Iterator[dict | None]
) -> Iterator[dict]:
    for chunk in iter_text_slices(texts):
        words = tokenize_batch(chunk)
        tokens_by_text = words.by_text(automaton.tokens(words.values))
        for text, tokens, prior in zip(chunk, tokens_by_text, prior_findings):
            matches = list(automaton.occurrences(tokens))
            raw_spans = [(start, end) for start, end, _ in matches]
            item_ids = automaton.items({state for *_, state in matches})
            if prior:
                raw_spans += [(span["start"], span["end"]) for span in prior["spans"]]
                item_ids.update(prior["item_ids"])
            spans = _merged(raw_spans)
            yield {
                "n_words": len(tokens),
                "n_hit": sum(end - start for start, end in spans),
                "spans": spans,
                "item_ids": sorted(item_ids),
                "cut_text": _remove_spans(text, spans) if spans else None,
            }


def _merged(raw_spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, end in sorted(raw_spans):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    word_starts, word_ends = word_offsets(text)
    keep_starts = [0, *(word_ends[end - 1] for _, end in spans)]
    keep_ends = [*(word_starts[start] for start, _ in spans), len(text)]
    return GAP_MARKER.encode().join(
        text[start:end] for start, end in zip(keep_starts, keep_ends)
    )
