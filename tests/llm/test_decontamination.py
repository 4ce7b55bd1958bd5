"""Tests for benchmark decontamination, using brute-force n-gram search as the reference."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hustings.llm.decontamination import GAP_MARKER, decontaminate, find_contamination
from hustings.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from hustings.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    make_documents,
    physical_plan,
    generate_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
ITEM_WORDS = generate_text(1, 30).split()
BENCHMARK = [
    (10, " ".join(ITEM_WORDS)),
    (9, " ".join(ITEM_WORDS[10:23])),
    (9, " ".join(ITEM_WORDS[10:23])),
    (3, "Short item"),
    (4, None),
    (5, "?"),
    (None, "nameless"),
]


def symbol_lists(alphabet: str, max_size: int):
    return st.lists(
        st.sampled_from([letter.encode() for letter in alphabet]), max_size=max_size
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(symbol_lists("abc", 9), max_size=6),
    symbol_lists("aabbcd", 40),
    st.integers(1, 5),
)
def test_automaton_finds_all_matching_ngrams(items, text, window_size):
    expected = set()
    for item_id, item in enumerate(items):
        width = min(window_size, len(item))
        ngrams = [item[i : i + width] for i in range(len(item) - width + 1) if width]
        starts = [i for i in range(len(text)) if text[i : i + width] in ngrams]
        expected |= {(i, i + width, str(item_id)) for i in starts}
    automaton = SuffixAutomaton(
        [(str(item_id), item) for item_id, item in enumerate(items)], window_size
    )
    matches = automaton.occurrences(automaton.tokens(pa.array(text, pa.large_binary())))
    assert {
        (start, end, item_id)
        for start, end, state in matches
        for item_id in automaton.items([state])
    } == expected


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, BENCHMARK_CONTAMINATION_SQL)
    assert True in expected["contaminated"].to_pylist()
    assert_same_rows(benchmark_contamination(spark, corpus_dir), expected)


def edge_case_documents(spark):
    texts = [
        None,
        "",
        " ".join(ITEM_WORDS[:12]),
        ", ".join(ITEM_WORDS[5:25]).upper(),
        f"{generate_text(2, 247)} {' '.join(ITEM_WORDS[:13])}",
        f"é {generate_text(2, 247)} ({' '.join(ITEM_WORDS[:13])})",
        f"short item nameless {generate_text(3, 60_000)} SHORT-ITEM",
        "short",
        "item",
    ]
    return with_clashing_columns(make_documents(spark, enumerate(texts)))


def test_edge_cases_match_reference_sql_in_single_and_multiple_passes(spark, tmp_path):
    docs_df = edge_case_documents(spark)
    benchmark_df = spark.createDataFrame(BENCHMARK, ITEMS_SCHEMA)
    docs_df.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = run_sql(str(tmp_path), BENCHMARK_CONTAMINATION_SQL)
    assert_same_rows(benchmark_contamination(spark, str(tmp_path)), expected)
    single_pass_rows = sorted(find_contamination(docs_df, benchmark_df).collect())
    assert single_pass_rows == sorted(
        find_contamination(docs_df, benchmark_df, automaton_bytes=5).collect()
    )
    assert single_pass_rows[3].item_ids == ["10", "9"]
    assert [tuple(span) for span in single_pass_rows[6].spans] == [
        (0, 3),
        (60_003, 60_005),
    ]


def test_drops_documents_at_five_percent_contamination_and_redacts_spans_below(spark):
    docs_df = edge_case_documents(spark)
    benchmark_df = spark.createDataFrame(BENCHMARK, ITEMS_SCHEMA)
    cleaned_df = decontaminate(
        docs_df.union(docs_df.filter("doc_id = 7")), benchmark_df
    )
    rows = sorted(cleaned_df.collect())
    assert cleaned_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in rows] == [0, 1, 2, 5, 6, 7, 7, 8]
    assert rows[:3] == docs_df.take(3)
    assert rows[3].text == f"é {generate_text(2, 247)} ({GAP_MARKER})" and rows[
        3
    ].n_chars == len(rows[3].text)
    assert physical_plan(decontaminate(docs_df, benchmark_df)).count("EvalPython") == 1
    assert find_contamination(cleaned_df, benchmark_df).filter("n_hit > 0").isEmpty()


def test_empty_tables(spark):
    docs_df = edge_case_documents(spark)
    benchmark_df = spark.createDataFrame(BENCHMARK, ITEMS_SCHEMA)
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
    assert decontaminate(docs_df.limit(0), benchmark_df).isEmpty()
