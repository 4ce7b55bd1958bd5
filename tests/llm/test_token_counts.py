"""Token counts against the unigram encoders of two tokenizer libraries."""

from __future__ import annotations

import functools
import struct
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import models

from hustings.llm.piece_automaton import PieceAutomaton
from hustings.llm.queries import COUNTING_VOCABULARY, read_table, token_counts
from hustings.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpus import (
    make_documents,
    generate_text,
    read_tokenizer_file,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "a  b\n\x00😀𒐫 12 ",
    "a  b",
    "a  b",
    generate_text(1, 30_000),
    "x" * 9000,
]


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """A SentencePiece model file, in protocol buffer encoding, with a made-up vocabulary."""

    def field(number: int, content: bytes) -> bytes:
        return bytes([number << 3 | 2, len(content)]) + content

    def piece(text: str, score: float, kind: int) -> bytes:
        return field(
            1, field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        )

    normal = b"".join(piece(text, score, 1) for text, score in scores.items())
    return piece("<unk>", 0, 2) + normal + field(3, field(1, b"identity"))


@functools.cache
def library_count():
    """Counts by the ``tokenizers`` library's unigram model over the same pieces and scores."""
    source = SentencePieceProcessor(
        model_proto=read_tokenizer_file(COUNTING_VOCABULARY)
    )
    pieces = [(source.id_to_piece(n), source.get_score(n)) for n in range(len(source))]
    model = models.Unigram(pieces, unk_id=0, byte_fallback=True)
    return lambda text: len(model.tokenize(source.normalize(text or "")))


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab?▁", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.lists(st.text("aab ?é", max_size=30), min_size=1, max_size=4),
)
def test_ties_and_unknown_characters_go_as_in_sentencepiece(scores, texts):
    model = make_unigram_model(scores)
    expected = [
        len(SentencePieceProcessor(model_proto=model).encode(text)) for text in texts
    ]
    counter = UnigramCounter(model)
    assert counter.count(texts) == expected
    with mock.patch.multiple(
        "hustings.llm.token_counts", WINDOW_CHARACTERS=11, SHORT_STRETCH=1
    ):
        assert counter.count(texts) == expected


def test_the_automaton_finds_every_piece_at_every_place():
    scores = {
        "a": -1,
        "ka": -2,
        "aka": -3,
        "a k": -4,
        "ki ko": -5,
        "на": -6,
        "ан": -7,
        "\x16": -8,
    }
    text = generate_text(1, 300) + generate_text(2, 300, "cc")
    automaton = PieceAutomaton(scores)
    states = automaton.states(np.frombuffer(text.encode(), np.uint8))
    for end in range(1, len(text) + 1):
        found = automaton.scores[:, states[len(text[:end].encode()) - 1]]
        expected = {
            len(p): score for p, score in scores.items() if text[:end].endswith(p)
        }
        assert {n + 1: found[n] for n in np.flatnonzero(np.isfinite(found))} == expected


def test_the_longest_last_piece_wins_a_tie():
    scores = {"▁": -1, "a": -1, "bc": -2, "▁ab": -3, "c": -1}
    assert UnigramCounter(make_unigram_model(scores)).count(["abc"]) == [
        len(["▁", "a", "bc"])
    ]


def test_sample_counts_equal_the_library(spark, sample_dirs):
    folder = str(sample_dirs / "sf0.001")
    texts = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    expected = {doc_id: library_count()(text) for doc_id, text in texts}
    assert dict(token_counts(spark, folder).collect()) == expected


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_odd_rows_each_get_their_count(spark, texts):
    table = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    counted = count_tokens(table, read_tokenizer_file(COUNTING_VOCABULARY)).collect()
    assert [tuple(row) for row in counted] == [
        (None, library_count()(text)) for text in texts
    ]
