"""Tests for byte-level BPE, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import hashlib
import struct
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hustings.llm import queries
from hustings.llm.bpe import FragmentEncoder, PreTokenizer, decode_ids, encode_texts
from hustings.llm.bpe_vocabulary import read_vocabulary
from tests.llm.corpus import (
    make_documents,
    physical_plan,
    generate_text,
    read_tokenizer_file,
    with_clashing_columns,
)

TOKENIZER_JSON = read_tokenizer_file(queries.BYTE_VOCABULARY).decode()
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
VOCABULARY = read_vocabulary(TOKENIZER_JSON)
SPLITTER = PreTokenizer(VOCABULARY)
MERGER = FragmentEncoder(VOCABULARY)

EDGE_CASE_FRAGMENTS = [
    *"'' 's 't 're 've 'm 'll 'd 'S ' s re l the ing a aaa 1 00 ½ ² . ... - = é ß 語 😀".split(),
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2028",
        "\u0301",
        "\u180e",
    ],
    *["<|endoftext|>", "<|endof", "text|>"],
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def test_query_matches_reference_tokenizer(spark, corpus_dir):
    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        ids = reference_token_ids(text)
        payloads = (
            pack_ids(ids),
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    rows = (
        queries.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.bpe_round_trip(spark, corpus_dir)
    assert sorted(map(tuple, result_df.collect())) == sorted(
        build_expected_row(*row) for row in rows
    )
    assert "Exchange" not in physical_plan(result_df)


@settings(max_examples=1500, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_fragment_encoding_matches_full_text_encoding(texts):
    fragments, offsets = SPLITTER.fragments([text.encode() for text in texts])
    encoded = MERGER.encode(fragments.to_pylist()).to_pylist()
    actual = [b"".join(encoded[start:end]) for start, end in pairwise(offsets)]
    assert actual == [pack_ids(reference_token_ids(text)) for text in texts]


def test_splits_words_at_byte_pairs_absent_from_vocabulary():
    fragments = SPLITTER.fragments([b"theQZing"])[0].to_pylist()
    assert (
        len(REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str("theQZing"))
        == 1
        < len(fragments)
    )
    for left, right in pairwise(fragments):
        assert not any(
            (left[-1:] + right[:1]).decode() in token
            for token in REFERENCE_TOKENIZER.get_vocab()
        )


def test_edge_cases_match_reference_and_round_trip(spark):
    rows = [
        *[
            (1, None),
            (2, ""),
            (None, "no id"),
            (3, "twice"),
            (3, "twice"),
            (4, "".join(EDGE_CASE_FRAGMENTS)),
        ],
        *[
            (5, "a" * 200_001),
            (6, " " * 70_000 + "x"),
            (7, generate_text(1, 400_000, "bb")),
        ],
    ]
    encoded_df = encode_texts(
        with_clashing_columns(make_documents(spark, rows)), VOCABULARY
    )
    expected = (
        (doc_id, reference_token_ids(text), text or "") for doc_id, text in rows
    )
    assert Counter(map(tuple, decode_ids(encoded_df, VOCABULARY).collect())) == Counter(
        (doc_id, len(ids), pack_ids(ids), text) for doc_id, ids, text in expected
    )
    assert decode_ids(
        encode_texts(make_documents(spark, []), VOCABULARY), VOCABULARY
    ).isEmpty()


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # Deliberately malformed input: 0xFF is not valid UTF-8.
    malformed_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert encode_texts(malformed_df, VOCABULARY).first().ids == pack_ids(
        reference_token_ids("a\ufffdb")
    )


@pytest.mark.parametrize("skip", [False, True])
def test_decoding_arbitrary_ids_matches_reference(spark, skip):
    emoji_ids = reference_token_ids("😀 語")
    id_lists = [
        [],
        emoji_ids[:1],
        emoji_ids[1:],
        emoji_ids[::-1],
        [50256, 64, 50256],
        [64, 50257, 2**32 - 1, 65],
    ]
    ids_df = spark.createDataFrame(
        [(None,), *((pack_ids(ids),) for ids in id_lists)], "ids binary"
    )
    actual = [row.text for row in decode_ids(ids_df, VOCABULARY, skip).collect()]
    assert actual == [
        "",
        *(
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=skip)
            for ids in id_lists
        ),
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="normalizer"):
        read_vocabulary(read_tokenizer_file(queries.TRAINING_VOCABULARY))
