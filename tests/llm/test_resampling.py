"""Test importance resampling and radix ranking against pure-Python reference implementations."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hustings.llm import queries, resampling
from hustings.llm.radix_sort import radix_rank
from hustings.llm.resampling import resample
from tests.llm.corpus import make_documents, generate_text, with_clashing_columns, words
from tests.rows import settings


def hash_features(text: str | None) -> list[int]:
    unigrams = words(text)
    features = [*unigrams, *map(" ".join, zip(unigrams, unigrams[1:]))]
    return [zlib.crc32(feature.encode()) % 10_000 for feature in features]


def reference_resample(rows, targets, percent, min_words, seed) -> Counter:
    source = Counter(bucket for _, text in rows for bucket in hash_features(text))
    target = Counter(bucket for text in targets for bucket in hash_features(text))
    totals = source.total() + 10_000, target.total() + 10_000
    ratios = (
        (target[b] + 1) * totals[0] / ((source[b] + 1) * totals[1])
        for b in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    eligible, too_short = [], []
    for doc_id, text in rows:
        buckets = hash_features(text)
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        digest = hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        row = (doc_id, len(buckets), weight, weight + noise)
        (eligible if len(words(text)) >= min_words else too_short).append(row)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    sample_size = len(eligible) * percent // 100
    ranked = enumerate(eligible + too_short, start=1)
    return Counter(
        (*row, rank if rank <= sample_size else None) for rank, row in ranked
    )


def test_query_matches_reference(spark, corpus_dir):
    rows = (
        queries.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    targets = [
        item.text
        for item in queries.read_table(spark, corpus_dir, "benchmark").collect()
    ]
    result = queries.resampled_documents(spark, corpus_dir)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert Counter(map(tuple, result.collect())) == reference_resample(
        rows, targets, 25, 20, 7
    )


@pytest.mark.parametrize("targets", [[generate_text(0, 300, "bb"), None, ""], []])
def test_edge_cases_match_reference(spark, targets):
    rows = [
        *(
            (n, generate_text(n, 30, lang))
            for n, lang in enumerate(["aa", "bb", "cc"] * 4)
        ),
        *[
            (20, None),
            (21, ""),
            (22, "?!"),
            (23, "One"),
            (24, "Two WÖRDS"),
            (None, generate_text(1, 9)),
        ],
        *[
            (-(2**63), generate_text(2, 5)),
            (2**63 - 1, generate_text(3, 5)),
            *[(25, generate_text(4, 8))] * 3,
        ],
        (26, f"{generate_text(5, 400_000)} {'long' * 50_000} end"),
    ]
    target_df = with_clashing_columns(make_documents(spark, enumerate(targets)))
    result = resample(
        with_clashing_columns(make_documents(spark, rows)), target_df, 80, min_words=2
    )
    assert Counter(map(tuple, result.collect())) == reference_resample(
        rows, targets, 80, 2, 0
    )


def test_sample_is_biased_towards_target_distribution(spark):
    rows = [(n, generate_text(n, 60, "bb" if n % 4 else "aa")) for n in range(600)]
    result = resample(
        make_documents(spark, rows),
        make_documents(spark, [(0, generate_text(-1, 40_000))]),
        10,
    )
    sampled_ids = [row.doc_id for row in result.filter("rank IS NOT NULL").collect()]
    assert len(sampled_ids) == 60
    assert sum(doc_id % 4 == 0 for doc_id in sampled_ids) > 22


@pytest.mark.parametrize(("percent", "contenders"), [(0, 10), (25, 30), (100, 100)])
def test_sorts_only_sampled_rows_and_ties(spark, monkeypatch, percent, contenders):
    def rank_with_count_check(df, keys):
        assert df.count() == contenders
        return radix_rank(df, keys, digit_bits=20)

    monkeypatch.setattr(resampling, "radix_rank", rank_with_count_check)
    rows = [(n % 10, "the same words") for n in range(100)]
    result = resample(
        make_documents(spark, rows).coalesce(2),
        make_documents(spark, []).limit(0),
        percent,
    )
    assert Counter(map(tuple, result.collect())) == reference_resample(
        rows, [], percent, 0, 0
    )


def test_empty_input_returns_no_rows(spark):
    assert resample(
        make_documents(spark, []), make_documents(spark, [(1, "some words")]), 25
    ).isEmpty()


@pytest.mark.parametrize(
    ("firsts", "seconds", "digit_bits"),
    [
        (range(-40, 40), range(300), 4),
        ([7] * 9 + [None, 8], [-(2**63), -1, 0, 2**40, 2**63 - 1, None], 16),
        ([5], [None], 12),
    ],
)
def test_radix_rank_matches_comparison_sort(spark, firsts, seconds, digit_bits):
    rng = random.Random(1)
    rows = [(rng.choice(firsts), rng.choice(seconds), serial) for serial in range(1500)]
    df = with_clashing_columns(
        spark.createDataFrame(rows, "a long, b long, serial long")
    )
    ranked_df = radix_rank(
        df, [F.bitwise_not("a"), F.col("b")], "rank", digit_bits, block_rows=64
    )
    rows.sort(
        key=lambda row: (row[0] is None, -(row[0] or 0), row[1] is None, row[1] or 0)
    )
    assert ranked_df.columns == df.columns
    actual = sorted(map(tuple, ranked_df.select("rank", "serial").collect()))
    assert actual == [(rank, row[2]) for rank, row in enumerate(rows, start=1)]


def test_radix_rank_distributes_skewed_digit_across_tasks(spark, without_broadcasts):
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        ranked_df = radix_rank(
            spark.range(4_000, numPartitions=1), [F.col("id") >= 3_990]
        )
    assert ranked_df.filter("rank = id + 1").count() == 4_000
    rows_per_task = ranked_df.groupBy(F.input_file_name()).count()
    assert max(row["count"] for row in rows_per_task.collect()) < 4_000 / 3
