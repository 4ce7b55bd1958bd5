"""Tests for BM25 search, using SQL and brute-force scoring as references."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from hustings.llm import lexical_search, queries
from hustings.llm.lexical_search import Bm25Params, search
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import make_documents, generate_text, with_clashing_columns, words

ITEMS_SCHEMA = "item_id string, text string"


def reference_bm25_search(rows, items, k: int, k1: int, b: int) -> Counter:
    docs = [(doc_id, Counter(words(text))) for doc_id, text in rows if words(text)]
    num_docs = len(docs)
    total_words = sum(term_freqs.total() for _, term_freqs in docs)
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id] |= set(words(text))

    def score_term(term: str, term_freqs: Counter) -> int:
        idf = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 100 - b + b * term_freqs.total() * num_docs // total_words
        return idf * (
            10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm)
        )

    hits = Counter()
    for item_id, query_terms in terms_by_item.items():
        scored = [
            (doc_id, sum(score_term(term, term_freqs) for term in query_terms))
            for doc_id, term_freqs in docs
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits.update(
            (item_id, rank, *hit)
            for rank, hit in enumerate(scored[:k], 1)
            if hit[1] > 0
        )
    return hits


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries.BEST_DOCUMENTS_SQL)
    assert_same_rows(queries.best_documents(spark, corpus_dir), expected)


@pytest.mark.parametrize(("k", "block_bytes"), [(3, 1 << 20), (40, 150)])
def test_edge_cases_and_ties_match_brute_force(spark, monkeypatch, k, block_bytes):
    monkeypatch.setattr(lexical_search, "_CELLS_AT_ONCE", 64)
    rng = random.Random(1)
    # A small vocabulary produces many identical bags of words and many ties between distinct ones.
    texts = (
        rng.choices("red Green blue grün other more".split(), k=4) for _ in range(500)
    )
    rows = [
        *zip(rng.sample(range(10, 2000), 500), map(" ".join, texts)),
        *[
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, "rare red"),
            (4, "rare red"),
            (None, "red, rare"),
        ],
        (5, f"{generate_text(1, 400_000)} last"),
    ]
    items = [
        *[
            ("a", "RED red"),
            ("b", "green blue"),
            ("b", "grün"),
            (None, "rare"),
            ("c", None),
        ],
        *[("d", "unheard"), ("e", "last"), ("e", "last"), ("f", "red green blue GRÜN")],
    ]
    input_dfs = make_documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    result_df = search(
        *map(with_clashing_columns, input_dfs), k, Bm25Params(20, 50), block_bytes
    )
    assert Counter(map(tuple, result_df.collect())) == reference_bm25_search(
        rows, items, k, 20, 50
    )


def test_large_group_of_tied_documents_is_ranked_by_ascending_id(spark):
    tied_df = spark.range(30_000).selectExpr(
        "30000 - id AS doc_id", "'same ' || id AS text"
    )
    unmatched_df = spark.range(40_000, 50_000).selectExpr(
        "id AS doc_id", "'other words' AS text"
    )
    result_df = search(
        tied_df.union(unmatched_df),
        spark.createDataFrame([("a", "same")], ITEMS_SCHEMA),
        k=5,
    )
    assert sorted((hit["rank"], hit.doc_id) for hit in result_df.collect()) == [
        (rank, rank) for rank in range(1, 6)
    ]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [("a", "word")]), ([(1, "word")], [])]
)
def test_empty_input_returns_no_rows(spark, rows, items):
    result_df = search(
        make_documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA), k=5
    )
    assert result_df.columns == ["item_id", "rank", "doc_id", "score"]
    assert result_df.isEmpty()
