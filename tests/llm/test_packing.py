"""Tests comparing token pieces with the reference tokenizer, and packing with bounds and optima."""

from __future__ import annotations

import math
import random
import string
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hustings.llm.packing import assemble_sequences, best_fit, lower_bound, pack_pieces
from hustings.llm.queries import TRAINING_VOCABULARY, packed_sequences, read_table
from hustings.llm.token_pieces import token_pieces
from tests.llm.corpus import (
    make_documents,
    generate_text,
    read_tokenizer_file,
    with_clashing_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_pieces(texts, capacity, tokenizer_file=TRAINING_VOCABULARY):
    tokenizer = Tokenizer.from_str(read_tokenizer_file(tokenizer_file).decode())
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def validate_and_count_sequences(packed_pdf, capacity) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the count."""
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets - sorted_pdf["length"] == sorted_pdf["offset"]
    ).all() and end_offsets.max() <= capacity
    return sorted_pdf["sequence_id"].nunique()


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_optimum_is_between_lower_bound_and_best_fit(lengths):
    sorted_lengths = np.array(sorted(lengths, reverse=True))
    bins = best_fit(sorted_lengths, 30)
    assert np.bincount(bins, sorted_lengths).max() <= 30
    optimum = min_bin_count(lengths, 30)
    assert (
        math.ceil(sum(lengths) / 30)
        <= lower_bound(sorted_lengths, 30)
        <= optimum
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34] * 10), 100) == 5
    assert lower_bound(np.array([85] * 4 + [20] * 10), 100) == 6


@pytest.mark.parametrize(
    ("name", "by_word"), [(TRAINING_VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_edge_cases_match_reference_tokenizer(spark, name, by_word):
    rng = random.Random(0)
    fragments = [*"aZs'.,. \n\t\r\x00\x0b\x1c\x85\xa0é\u0301\u0338Σİ9😀<|"]
    fragments += ["<|endoftext|>", "'ll", "the"]
    texts = [None, "", " ", "<|ENDOFTEXT|>", generate_text(1, 20_000), "ab" * 9_000]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    accents_and_punctuation = [
        *"asÀéÿ×÷9 \u0338" * 3,
        *string.punctuation,
        "<|endoftext|>",
    ]
    texts += ["".join(rng.choices(accents_and_punctuation, k=60)) for _ in range(300)]
    characters = [*map(chr, range(0x600)), *" " * 300]
    texts += ["".join(rng.choices(characters, k=200)) for _ in range(300)]
    docs_df = with_clashing_columns(make_documents(spark, enumerate(texts)))
    pieces_df = token_pieces(
        docs_df, read_tokenizer_file(name).decode(), 1, 64, by_word
    )
    assert sorted(map(tuple, pieces_df.collect())) == list(
        reference_pieces(enumerate(texts), 64, name)
    )


def test_by_word_mode_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        token_pieces(
            make_documents(spark, []),
            read_tokenizer_file("byte_bpe_50k.json").decode(),
            1,
            8,
            True,
        )


def test_sample_packing_is_lossless_and_near_optimal(spark, corpus_dir):
    texts = (
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    packed_pdf = packed_sequences(spark, corpus_dir).toPandas()
    expected = [(*piece, crc32(ids)) for *piece, ids in reference_pieces(texts, 4096)]
    assert sorted(map(tuple, packed_pdf.iloc[:, :5].values)) == sorted(expected)
    assert (
        validate_and_count_sequences(packed_pdf, 4096)
        <= math.ceil(packed_pdf["length"].sum() / 4096) + 1
    )


def test_repacking_reduces_sequence_count_regardless_of_input_partitioning(
    spark, without_broadcasts
):
    rng = random.Random(0)
    pieces_df = spark.createDataFrame(
        [(n, 0, rng.randint(15, 45)) for n in range(1500)], PIECES_SCHEMA
    )
    packed_pdf = pack_pieces(pieces_df, 100, pieces_per_partition=30).toPandas()
    partition_expr = "pmod(xxhash64(xxhash64(doc_id, piece, length), 0), 50) AS p"
    first_pass_df = pieces_df.selectExpr("length", partition_expr)
    lengths_by_partition = (
        first_pass_df.toPandas()
        .sort_values("length", ascending=False)
        .groupby("p")["length"]
    )
    baseline_count = sum(
        best_fit(lengths.to_numpy(), 100).max() + 1
        for _, lengths in lengths_by_partition
    )
    assert validate_and_count_sequences(packed_pdf, 100) < baseline_count
    repartitioned_pdf = pack_pieces(
        pieces_df.repartition(3), 100, pieces_per_partition=30
    ).toPandas()
    assert sorted(map(tuple, packed_pdf.values)) == sorted(
        map(tuple, repartitioned_pdf.values)
    )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    rows = [(None, generate_text(n % 9, 5 * (n % 9))) for n in range(20)]
    pieces_df = token_pieces(
        make_documents(spark, rows),
        read_tokenizer_file(TRAINING_VOCABULARY).decode(),
        1,
        32,
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "0 AS key", "0 AS offset", "0 AS row"), 32
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert len(packed_rows) == pieces_df.count()
    for piece in packed_rows:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert piece.offset in sequence.offsets
    assert pack_pieces(pieces_df.limit(0), 32).isEmpty()
