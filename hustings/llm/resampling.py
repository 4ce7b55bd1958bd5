"""Sample documents to match a target distribution using importance resampling.

The corpus and the target are each represented as counts of hashed unigrams and bigrams. Their log
probability ratio is computed per hash bucket, and a document's weight is the mean log ratio of its
features. Adding Gumbel noise and keeping the top scores gives a weighted sample without replacement
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).

Weights and scores are integers in thousandths of a nat and the noise is a hash of the id, so the
sample is deterministic regardless of partitioning. Texts are scanned twice and never shuffled, and
only rows at or above the score cutoff go through the radix sort that ranks them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.radix_sort import radix_rank
from hustings.llm.words import (
    limit_arrow_batch_size,
    dictionary_encode_words,
    tokenize_batch,
    iter_text_slices,
)
from hustings.sources.scratch import materialize

BUCKETS = 10_000


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int,
    min_words: int = 0,
    seed: int = 0,
    num_buckets: int = BUCKETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and, for sampled rows, ``rank``.

    Samples the top ``percent`` by score, rounded down, of the documents with at least ``min_words``
    words. Ties go to the smaller id. Shorter documents still contribute to the corpus counts.

    Texts are never truncated, and a null or empty text has no features and weight 0. A null id is
    hashed as an empty string and sorts last in ties. Duplicate rows are counted separately and get
    consecutive ranks. Other columns are ignored. Empty input returns no rows, and an empty target
    favours rare features.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    log_ratios = bucket_gains(
        count_features(documents, num_buckets), count_features(target, num_buckets)
    )
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    scored_df = materialize(
        importance_weights(documents, log_ratios).withColumn("score", score), "scores"
    )
    has_min_words = F.col("n_words") >= min_words
    sample_size, cutoff = _compute_score_cutoff(
        scored_df.filter(has_min_words), percent
    )
    is_candidate = has_min_words & (F.col("score") >= cutoff)
    ranked_df = radix_rank(
        scored_df.filter(is_candidate), [F.bitwise_not("score"), F.col("doc_id")]
    )
    return ranked_df.unionByName(
        scored_df.filter(~is_candidate), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_features",
        "weight",
        "score",
        f"IF(rank <= {sample_size}, rank, NULL) AS rank",
    )


def count_features(documents: DataFrame, num_buckets: int = BUCKETS) -> np.ndarray:
    """Count the features of ``text`` per hash bucket. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets + 1, np.int64)
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                counts += np.bincount(
                    _hash_features(chunk, num_buckets)[0].ravel(), minlength=len(counts)
                )
        nonzero_buckets = np.flatnonzero(counts[:num_buckets])
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    limit_arrow_batch_size(documents.sparkSession)
    partial_counts_df = documents.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(num_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-source log probability ratio, in integer thousandths of a nat.

    Add-one smoothing keeps the log ratio finite for buckets that are empty on either side.
    """
    source, target = source + 1, target + 1
    ratios = target * float(source.sum()) / (source * float(target.sum()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def importance_weights(documents: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean log ratio."""
    lookup = np.append(log_ratios, 0)

    @F.arrow_udf("n_words long, n_features long, weight long")
    def compute_weights(texts: pa.Array) -> pa.Array:
        word_counts, log_ratio_sums = [], []
        for chunk in iter_text_slices(texts):
            features, offsets = _hash_features(chunk, len(lookup) - 1)
            word_counts.append(np.diff(offsets))
            log_ratio_sums.append(
                np.diff(np.append(0, lookup[features].sum(axis=0).cumsum())[offsets])
            )
        n_words = np.concatenate(word_counts)
        n_features = np.maximum(2 * n_words - 1, 0)
        weight = np.concatenate(log_ratio_sums) // np.maximum(n_features, 1)
        field_names = ["n_words", "n_features", "weight"]
        return pa.StructArray.from_arrays([n_words, n_features, weight], field_names)

    limit_arrow_batch_size(documents.sparkSession)
    return documents.select("doc_id", compute_weights("text").alias("found")).select(
        "doc_id", "found.*"
    )


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Return standard Gumbel noise in integer thousandths, from the SHA-256 of the seed and id."""
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def _compute_score_cutoff(eligible_df: DataFrame, percent: int) -> tuple[int, int]:
    """Return the sample size and the minimum sampled score, computed from a score histogram.

    Scores are logarithms of 64-bit counts in integer thousandths, so fewer than 120,000 distinct
    values are collected to the driver.
    """
    histogram = dict(
        sorted(eligible_df.groupBy("score").count().collect(), reverse=True)
    )
    sample_size = sum(histogram.values()) * percent // 100
    cumulative_counts = zip(histogram, accumulate(histogram.values()))
    return sample_size, next(
        (score for score, count in cumulative_counts if count >= sample_size), 0
    )


def _hash_features(
    texts: Sequence[bytes], num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of the unigram and bigram ending at each word, and per-text word offsets.

    A text's first word has no bigram and gets the sentinel bucket ``num_buckets``. CRC is linear,
    so a bigram's checksum is derived from those of its two words without concatenating them.
    """
    words = tokenize_batch(texts)
    vocab, indices = dictionary_encode_words(words.values)
    word_crcs = np.fromiter(map(zlib.crc32, vocab), np.uint32, len(vocab))
    crcs_with_space = np.array(
        [zlib.crc32(b" ", crc) for crc in word_crcs.tolist()], "<u4"
    )
    lengths, length_ids = np.unique(
        np.fromiter(map(len, vocab), np.int64), return_inverse=True
    )
    checksums = np.tile(word_crcs[indices], (2, 1))
    prefix_crc_bytes = crcs_with_space[indices[:-1]].view(np.uint8)
    table_offsets = (length_ids * 256)[indices[1:]]
    for byte_index, tables in enumerate(_crc_shift_tables(lengths.tolist())):
        checksums[1, 1:] ^= tables[table_offsets + prefix_crc_bytes[byte_index::4]]
    features = checksums % np.uint32(num_buckets)
    offsets = np.concatenate([[0], words.bounds, [len(indices)]])
    features[1, offsets[offsets < len(indices)]] = num_buckets
    return features, offsets


def _crc_shift_tables(lengths: Sequence[int]) -> np.ndarray:
    """Build lookup tables that shift a CRC-32 past a suffix of each given length in bytes.

    There is one table per CRC byte, indexed by suffix length and then by byte value.
    """
    bit_shifts = np.zeros((len(lengths), 32), np.uint32)
    for row, zero_bytes in enumerate(map(bytes, lengths)):
        bit_shifts[row] = [zlib.crc32(zero_bytes, 1 << bit) for bit in range(32)]
        bit_shifts[row] ^= np.uint32(zlib.crc32(zero_bytes))
    bit_shifts = bit_shifts.reshape(-1, 4, 8).swapaxes(0, 1)
    tables = np.zeros((4, len(lengths), 1), np.uint32)
    for bit in range(8):
        tables = np.concatenate([tables, tables ^ bit_shifts[:, :, bit, None]], axis=2)
    return tables.reshape(4, 256 * len(lengths))
