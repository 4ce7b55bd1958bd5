"""Tests for near-duplicate clustering, using all-pairs alignment as the reference."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hustings.llm import near_links, order_minhash
from hustings.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from hustings.llm.order_minhash import (
    OrderMinHash,
    TextSketch,
    find_nearest_candidates,
    hash_words,
    within_edit_distance,
    word_parities,
)
from hustings.llm.queries import near_duplicate_classes, read_table
from tests.llm.corpus import make_documents, generate_text, with_clashing_columns, words

RULE = OrderMinHash()


def lcs_length(left, right) -> int:
    dp_row = np.zeros(len(right) + 1, int)
    right = np.array(right)
    for symbol in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right == symbol))
        )
    return dp_row[-1]


def brute_force_classes(texts: dict[int, str | None]) -> dict[int, int]:
    hashes = {
        doc_id: list(map(hash, words(text) or [text or ""]))
        for doc_id, text in texts.items()
    }
    word_counts = {doc_id: Counter(sequence) for doc_id, sequence in hashes.items()}
    class_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        threshold = 4 * (len(hashes[a]) + len(hashes[b]))
        if (
            class_ids[a] == class_ids[b]
            or 9 * min(len(hashes[a]), len(hashes[b])) < threshold
        ):
            continue
        if 9 * (word_counts[a] & word_counts[b]).total() < threshold:
            continue
        if 9 * lcs_length(hashes[a], hashes[b]) >= threshold:
            old_label, new_label = max(class_ids[a], class_ids[b]), min(
                class_ids[a], class_ids[b]
            )
            class_ids = {
                doc_id: new_label if label == old_label else label
                for doc_id, label in class_ids.items()
            }
    return class_ids


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{seed}"
    return " ".join(tokens)


def compute_band_keys(text: str, minhash: OrderMinHash = RULE) -> np.ndarray:
    return minhash.band_keys(minhash.shingles(hash_words([text.encode()])[0]))


def make_seat(node: int, text: str) -> TextSketch:
    (word_hashes,) = hash_words([text.encode()])
    return TextSketch(node, node, len(word_hashes), word_parities(word_hashes))


def collect_class_ids(spark, texts, **options) -> dict[int, int]:
    result_df = duplicate_classes(make_documents(spark, texts.items()), **options)
    return dict(result_df.select("doc_id", "class_id").collect())


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.integers(0, 2), max_size=30), st.lists(st.integers(0, 2), max_size=30)
)
def test_banded_alignment_is_exact_at_distance_limit(left, right):
    distance = len(left) + len(right) - 2 * lcs_length(left, right)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(order_minhash, "_STRIP", 4)
        assert within_edit_distance(left, right, distance)
        assert not within_edit_distance(left, right, distance - 1)


def test_band_keys_are_sensitive_to_order_and_repetition():
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    minhash = OrderMinHash(5, 0.8, 3, 2, bands=400)
    baseline_keys = compute_band_keys(f"{first} {second}", minhash)
    assert (
        baseline_keys
        == compute_band_keys(mutate_text(f"{first} {second}", 1, 0), minhash)
    ).mean() > 0.8
    assert (
        baseline_keys == compute_band_keys(f"{second} {first}", minhash)
    ).mean() < 0.15
    assert (
        compute_band_keys(first, minhash) == compute_band_keys(f"{first} " * 4, minhash)
    ).mean() < 0.05


def test_candidate_recall_at_similarity_threshold():
    hits = Counter()
    for seed in range(300):
        text, sampled_indices = generate_text(seed, 180), sorted(
            random.Random(seed).sample(range(180), 144)
        )
        variants = {
            "cut short": " ".join(text.split()[:144]),
            "replaced": mutate_text(text, 20, seed),
            "left out": " ".join(np.array(text.split())[sampled_indices]),
        }
        hits.update(
            edit_type
            for edit_type, variant in variants.items()
            if (compute_band_keys(text) == compute_band_keys(variant)).any()
        )
    assert (
        hits["cut short"] == 300 and hits["replaced"] >= 297 and hits["left out"] >= 255
    )


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 140), st.randoms())
def test_prefilter_never_overestimates_edit_distance(size, rng):
    original = [rng.randrange(50) for _ in range(size)]
    edited = [word for word in original if rng.random() < 0.93] + [99] * rng.randint(
        1, 9
    )
    distance = len(original) + len(edited) - 2 * lcs_length(original, edited)
    sketches = [
        make_seat(node, " ".join(map(str, text)))
        for node, text in enumerate([original, edited])
    ]
    candidates = list(find_nearest_candidates(sketches, sketches, RULE, 5))
    assert all(edits <= distance for _, _, edits in candidates)
    assert len(candidates) == 2 or 9 * distance > len(original) + len(edited)


def test_near_duplicate_class_is_connected_with_minimum_links(spark):
    rows = [(seed, mutate_text(generate_text(1, 300), 3, seed)) for seed in range(200)]
    actual = duplicate_classes(make_documents(spark, rows)).collect()
    assert {(row.class_id, row.class_size) for row in actual} == {(0, 200)}
    assert sum(row.n_links for row in actual) == 2 * 199


def test_prefilter_rejects_same_lines_with_different_repeat_counts():
    first = generate_text(1, 12)
    second = generate_text(2, 12)
    sketches = [
        make_seat(n, f"{first} " * n + f"{second} " * (60 - n)) for n in (10, 30, 50)
    ]
    assert not list(find_nearest_candidates(sketches, sketches, RULE, 5))


def test_sample_classes_match_brute_force(spark, corpus_dir):
    texts = dict(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    rows = near_duplicate_classes(spark, corpus_dir).collect()
    assert {row.doc_id: row.class_id for row in rows} == brute_force_classes(texts)
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)


def test_skewed_buckets_match_brute_force_with_small_blocks(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(near_links, "CROWDED_BLOCKS", 3)
    base_text = generate_text(1, 150)
    passage = generate_text(2, 80)
    duplicates = [mutate_text(base_text, 1 + seed % 19, seed) for seed in range(60)]
    boilerplate = [
        f"{passage} {generate_text(seed, 9 + seed % 12 * 9)}"
        for seed in range(100, 160)
    ]
    variants = [
        mutate_text(text, 4, seed)
        for seed, text in enumerate((duplicates + boilerplate)[::5], 200)
    ]
    texts = dict(enumerate([*duplicates, *boilerplate, *variants]))
    assert collect_class_ids(spark, texts, block_words=4096) == brute_force_classes(
        texts
    )


def test_heavy_tiles_get_distinct_tasks_when_enough_tasks_exist(spark):
    groups_df = spark.range(500).selectExpr(
        "id AS leader",
        "1 + id % 2 AS rows",
        "1 + id % 5 AS columns",
        "IF(id < 20, 2, 0) AS load",
    )
    heavy_groups = (
        near_links.assign_tiles_to_tasks(groups_df).filter("load > 0").collect()
    )
    tasks = [
        row.first_task + tile
        for row in heavy_groups
        for tile in range(row.rows * row.columns)
    ]
    assert sorted(task % 90 for task in tasks) == list(range(90))


def test_finds_near_duplicate_ranked_below_false_positives(spark, monkeypatch):
    monkeypatch.setattr(near_links, "_LIKELY_VOTES", 1_000)
    passages = [generate_text(seed, 40) for seed in range(4)]
    # These texts contain the same words, so the prefilter ranks them all above any edited copy.
    permuted = [" ".join(order) for order in itertools.permutations(passages)]
    texts = dict(enumerate([*permuted, *(f"{text} and more" for text in permuted)]))
    assert collect_class_ids(spark, texts) == {doc_id: doc_id % 24 for doc_id in texts}


def test_threshold_is_inclusive_and_edge_cases_are_clustered(spark):
    base_words = generate_text(1, 100).split()
    long_text = generate_text(2, 30_000)
    other_words = generate_text(3, 100).split()
    texts = [
        *(
            " ".join(part)
            for part in (
                base_words,
                base_words[:80],
                other_words,
                other_words[:79],
                base_words[50:] + base_words[:50],
            )
        ),
        *(None, "", "?!", "?!", "...", "Two words", "two, WORDS!", "two words more"),
        *(long_text, mutate_text(long_text, 100, 0), "la " * 9_000, "la " * 10_000),
    ]
    expected = [0, 0, 2, 3, 4, 5, 5, 7, 7, 9, 10, 10, 12, 13, 13, 15, 15]
    assert collect_class_ids(spark, dict(enumerate(texts))) == dict(enumerate(expected))


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    a, b, c, d = (generate_text(seed, 200) for seed in range(4))
    rows = [
        (2, a),
        (2, a),
        (3, mutate_text(a, 1, 0)),
        (None, a),
        (2, b),
        (None, c),
        (9, d),
        (8, d),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(2, a), (2, b), (None, c), (8, d)]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()
