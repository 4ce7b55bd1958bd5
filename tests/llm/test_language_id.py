"""Tests for language identification: synthetic language mixtures and held-out accuracy."""

from __future__ import annotations

import itertools
import random
import string
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from hustings.llm import language_id
from hustings.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from hustings.llm.queries import (
    document_languages,
    held_out,
    language_model,
    read_table,
)
from tests.llm.corpus import make_documents, generate_text, with_clashing_columns


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa", "aa", "bb", "cc"] * 10
    rows = [(n, generate_text(n, 300, lang), lang) for n, lang in enumerate(languages)]
    edge_cases = [
        (None, None, "aa"),
        (90, "", "bb"),
        (91, "123", "cc"),
        (92, generate_text(0, 999, "bb"), None),
    ]
    return train_language_model(
        with_clashing_columns(make_documents(spark, rows + edge_cases))
    )


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    labels_df = read_table(spark, corpus_dir, "documents").select("doc_id", "lang")
    predictions_pdf = (
        document_languages(spark, corpus_dir).join(labels_df, "doc_id").toPandas()
    )
    assert list(predictions_pdf["held_out"]) == [
        crc32(str(n).encode()) % 3 == 1 for n in predictions_pdf["doc_id"]
    ]
    held_out_pdf = predictions_pdf[predictions_pdf["held_out"]]
    assert (held_out_pdf["lang_pred"] == held_out_pdf["lang"]).mean() >= 0.99
    assert (
        len(predictions_pdf) == labels_df.count()
        and predictions_pdf["score"].between(0, 1).all()
    )


def test_training_excludes_held_out_documents(spark, sample_dirs):
    docs_df = read_table(spark, str(sample_dirs / "sf0.001"), "documents")
    corrupted_df = docs_df.withColumns(
        {
            name: F.when(held_out(), "xx").otherwise(F.col(name))
            for name in ("lang", "text")
        }
    )
    baseline_model = language_model(docs_df)
    retrained_model = language_model(corrupted_df.repartition(3))
    assert baseline_model.languages == retrained_model.languages
    assert np.array_equal(
        baseline_model.log_probabilities, retrained_model.log_probabilities
    )


def test_estimates_proportions_and_ignores_single_foreign_word(spark, model):
    mixtures = [{"bb": 500}, {"aa": 700, "cc": 300}, {"cc": 500, "bb": 400, "aa": 100}]
    texts = [
        " ".join(generate_text(99, n, lang) for lang, n in word_counts.items())
        for word_counts in mixtures
    ]
    texts.append(f"{generate_text(99, 40_000, 'aa')} {generate_text(99, 1, 'cc')}")
    predictions = sorted(
        identify_languages(make_documents(spark, enumerate(texts)), model).collect()
    )
    for row, mixture in zip(predictions, [*mixtures, {"aa": 1}]):
        shares = {lang: n / sum(mixture.values()) for lang, n in mixture.items()}
        assert [component.lang for component in row.mixture] == list(shares)
        assert dict(row.mixture) == pytest.approx(shares, abs=0.04)
        assert row.score == pytest.approx(shares[row.lang_pred], abs=0.04)


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    valid_text = generate_text(99, 30, "bb").upper()
    texts = [
        None,
        "",
        "12 + ³ — 😀 \u00a0",
        "αυτό είναι ένα κείμενο " * 20,
        valid_text,
        valid_text,
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, [(None, text, "cc") for text in texts])
    )
    predictions = identify_languages(docs_df, model).collect()
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0, [])] * 3
    assert predictions[3].lang_pred in model.languages and predictions[3].score == 0
    filtered_df = filter_by_language(docs_df, model)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and filtered_df.collect() == docs_df.tail(2)
    )
    assert filter_by_language(docs_df, model, languages=["aa"]).isEmpty()
    assert filter_by_language(docs_df.limit(0), model).isEmpty()


def test_keeps_mixed_text_when_target_languages_meet_min_share(spark, model):
    docs_df = make_documents(
        spark, [(1, f"{generate_text(1, 200, 'aa')} {generate_text(2, 200, 'bb')}")]
    )
    assert filter_by_language(docs_df, model).count() == 1
    assert filter_by_language(docs_df, model, languages=["aa", "cc"]).isEmpty()
    assert (
        filter_by_language(docs_df, model, min_share=0.4, languages=["aa"]).count() == 1
    )


def test_empty_model_predicts_undetermined(spark):
    docs_df = make_documents(spark, [(1, generate_text(1, 20)), (2, None), (3, "4")])
    empty_model = train_language_model(docs_df)
    assert identify_languages(docs_df, empty_model).first()[1:] == ("und", 0.0, [])
    assert filter_by_language(docs_df, empty_model).collect() == docs_df.take(1)


def test_model_supports_600_languages_within_size_limit(spark):
    def generate_language_text(language: int, seed: int) -> str:
        syllable_rng = random.Random(language)
        rng = random.Random(seed)
        syllables = [
            "".join(syllable_rng.choices(string.ascii_lowercase, k=2))
            for _ in range(10)
        ]
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(80))

    rows = [
        (n, generate_language_text(n, seed), f"l{n}")
        for n in range(600)
        for seed in range(2)
    ]
    large_model = train_language_model(make_documents(spark, rows))
    assert (
        len(large_model.languages) == 600
        and large_model.log_probabilities.size <= language_id.MODEL_CELLS
    )
    predictions_df = identify_languages(
        make_documents(spark, [(n, generate_language_text(n, 9)) for n in range(600)]),
        large_model,
    )
    assert all(row.lang_pred == f"l{row.doc_id}" for row in predictions_df.collect())


def test_breaks_ties_by_language_frequency_then_name(spark):
    text = generate_text(1, 200)
    docs_df = make_documents(
        spark, [(0, text, "a"), *((1, t, lang) for lang in "cb" for t in (text, ""))]
    )
    assert (
        identify_languages(docs_df, train_language_model(docs_df)).first().lang_pred
        == "b"
    )


@pytest.mark.parametrize("seed", range(12))
def test_mixture_matches_grid_search(seed):
    rng = np.random.default_rng(seed)
    true_languages = rng.permutation(4)[: 1 + seed % 3]
    log_likelihoods = -rng.uniform(2, 8, (300, 4))
    log_likelihoods[
        np.arange(300),
        rng.choice(true_languages, 300, p=rng.dirichlet([9] * len(true_languages))),
    ] = 0

    def score_mixture(mixture: dict[int, float]) -> float:
        likelihoods = np.exp(log_likelihoods[:, list(mixture)]) @ list(mixture.values())
        return np.log(likelihoods).sum() - len(mixture) * language_id._PENALTY * np.log(
            302
        )

    mixtures = (
        dict(zip(languages, np.diff([0, *split_points, 50]) / 50))
        for size in (1, 2, 3)
        for languages in itertools.combinations(range(4), size)
        for split_points in itertools.combinations(range(1, 50), size - 1)
    )
    actual = language_id._choose_mixture(
        log_likelihoods, np.ones(300), int(log_likelihoods.sum(axis=0).argmax())
    )
    assert actual == pytest.approx(max(mixtures, key=score_mixture), abs=0.02)
