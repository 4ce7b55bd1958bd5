"""Tests for licence detection against a naive reference search and on modified notices."""

from __future__ import annotations

import json

import pytest

from hustings.llm.licence_templates import TEMPLATES, Template
from hustings.llm.licences import inverse_frequencies, scan_licences
from hustings.llm.queries import licence_labels, read_table
from tests.llm.corpus import (
    make_documents,
    physical_plan,
    generate_text,
    with_clashing_columns,
    words,
)

LICENCE_NAMES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
NOTICES = {template.name: template.text for template in TEMPLATES}


def reference_scan(text):
    tokens = words(text)
    matches = [
        (start, label)
        for label, name in LICENCE_NAMES.items()
        for start in range(len(tokens))
        if tokens[start : start + len(name.split())] == name.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def assert_matches_reference_scan(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = licence_labels(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[1:6]) == reference_scan(texts[row.doc_id])
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_licence_names_match_reference_scan(spark, corpus_dir):
    assert_matches_reference_scan(spark, corpus_dir)


def test_scan_plan_has_no_python_operators(spark, corpus_dir):
    plan = physical_plan(licence_labels(spark, corpus_dir))
    assert not any(node in plan for node in ("Python", "Arrow", "RDD"))


def test_edge_cases_match_reference_scan(spark, tmp_path):
    texts = [
        None,
        "",
        "MIT",
        "license MIT",
        "mit_LICENSE mit-license; Apache\nLicense",
        "MİT license, mit licenseé, public license",
        "general general public license license",
        "mit license " * 30_000,
    ]
    docs_df = with_clashing_columns(make_documents(spark, enumerate(texts)))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_reference_scan(spark, str(tmp_path))


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    # The notices are deliberately altered.
    mit_notice = NOTICES["mit-notice"]
    texts = {
        1: f"{generate_text(1, 10)} {mit_notice} {generate_text(2, 10)}",
        2: mit_notice.replace("any person", "any natural or legal person").replace(
            "merge", "join"
        ),
        3: mit_notice.replace("without restriction", "with restriction"),
        4: "hereby granted, free of charge " + "word " * 20 + "without restriction",
        5: mit_notice.replace("any person", "any " + generate_text(3, 50)),
        6: "Licensed under CC BY-NC-SA 4.0. " + NOTICES["lgpl-notice"],
    }
    rows_by_id = {
        row.doc_id: row
        for row in scan_licences(make_documents(spark, texts.items())).collect()
    }
    assert [tuple(match) for match in rows_by_id[1].matches] == [
        (10, "mit-notice", "mit", 1.0)
    ]
    assert [match.label for match in rows_by_id[2].matches] == ["mit"]
    assert rows_by_id[3].matches == rows_by_id[4].matches == rows_by_id[5].matches == []
    assert {match.label for match in rows_by_id[6].matches} == {
        "cc-by-nc-sa",
        "gpl",
        "lgpl",
    }


def test_every_template_matches_its_own_text(spark):
    docs_df = make_documents(spark, enumerate(template.text for template in TEMPLATES))
    for row in scan_licences(docs_df).collect():
        expected = TEMPLATES[row.doc_id]
        assert (0, expected.name, expected.label, 1.0) in map(tuple, row.matches)


def test_deduplicates_rows_and_scans_distinct_texts_with_same_id_separately(spark):
    rows = [
        (1, "mit license"),
        (1, "mit license"),
        (None, "mit x"),
        (None, "x license"),
    ]
    result_df = scan_licences(make_documents(spark, rows))
    assert sorted(
        (row.doc_id or 0, len(row.matches)) for row in result_df.collect()
    ) == [
        (0, 0),
        (0, 0),
        (1, 1),
    ]
    assert scan_licences(make_documents(spark, [])).isEmpty()


def test_precomputed_idf_reproduces_full_corpus_matches_on_subset(spark):
    # The notices are deliberately altered: each has one word replaced.
    notice_words = NOTICES["mit-notice"].split()
    texts = [
        " ".join([*notice_words[:i], "x", *notice_words[i + 1 :]])
        for i in range(len(notice_words))
    ]
    docs_df = make_documents(
        spark, enumerate([*texts, *[" ".join(notice_words[::2])] * 50])
    )
    idf = json.loads(json.dumps(inverse_frequencies(docs_df)))
    expected = scan_licences(docs_df).filter("doc_id < 40").collect()
    assert sorted(
        scan_licences(docs_df.filter("doc_id < 40"), idf=idf).collect()
    ) == sorted(expected)
    assert any(match.score < 1 for row in expected for match in row.matches)
    with pytest.raises(ValueError, match="no weight"):
        scan_licences(docs_df, [Template("new", "new", "unheard wording")], idf=idf)


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(
            make_documents(spark, []),
            [Template("odd", "odd", "some words", ("others",))],
        )
