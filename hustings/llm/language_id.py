"""Identify the languages in each document and estimate their proportions.

Each document is modelled as a mixture in which every word is drawn from one of a few languages.
Character n-grams give a word's likelihood in each language, and expectation-maximisation fits the
mixture weights. Languages are added greedily while they improve the log-likelihood by more than a
penalty (Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents", 2014). An extra background component with a uniform n-gram distribution accounts for
text in unknown languages.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hustings.llm.words import (
    SLICE_BYTES,
    limit_arrow_batch_size,
    dictionary_encode_words,
    tokenize_batch,
    iter_text_slices,
)

UNDETERMINED = "und"
NGRAM_ORDERS = 4
# Maximum number of bits in an n-gram hash.
FEATURE_BITS = 18
# Approximate number of float32 values in the model across all languages. It is sent to every task.
MODEL_CELLS = 1 << 23

_MIN_FEATURE_BITS = 4
# Working memory grows with the number of languages, so text slices shrink beyond this count.
_LANGUAGES_PER_SLICE = 16
# Interpolation weight of the background distribution, which pools all languages and a uniform one.
_SMOOTHING = 0.02
# Cap, in nats, on one word's evidence against a language, since it may be a name or a loanword.
_MAX_EVIDENCE = 8.0
# In scripts without spaces, a long run of letters counts as several words.
_LETTERS_PER_WORD = 12
# Log-likelihood gain, in nats, needed to add a language; scaled by the log of the document length.
_PENALTY = 4.0
_TOLERANCE = 1e-3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors (from document counts) and n-gram log probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @property
    def feature_bits(self) -> int:
        """The number of bits in an n-gram hash."""
        return self.log_probabilities.shape[1].bit_length() - 1


def train_language_model(
    labelled: DataFrame, model_cells: int = MODEL_CELLS
) -> LanguageModel:
    """Train an n-gram model on the full ``text`` of every row with a ``lang``, duplicates included.

    Any number of languages is supported, with ``model_cells`` divided evenly among them. By default
    n-grams are hashed to 18 bits for up to 32 languages, 15 bits for 256 and 13 bits for 1,024.
    Counts are pre-aggregated per task, so neither a task's state nor the collected result has more
    cells than the model.
    """
    limit_arrow_batch_size(labelled.sparkSession)
    labelled = labelled.where("lang IS NOT NULL").select("lang", "text")
    doc_counts = dict(labelled.groupBy("lang").count().collect())
    languages = tuple(sorted(doc_counts))
    bits = (model_cells // max(len(languages), 1)).bit_length() - 1
    bits = min(max(bits, _MIN_FEATURE_BITS), FEATURE_BITS)
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, languages, bits), "cell int, n double"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    probs = np.zeros((len(languages), 1 << bits), np.float32)
    probs.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    probs /= np.maximum(probs.sum(axis=1, keepdims=True), 1)
    background = (probs.sum(axis=0) + 1 / probs.shape[1]) / (len(languages) + 1)
    class_counts = np.array([doc_counts[language] for language in languages], float)
    smoothed = (1 - _SMOOTHING) * probs + _SMOOTHING * background
    return LanguageModel(
        languages, np.log(class_counts / class_counts.sum()), np.log(smoothed)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, primary language ``lang_pred``, ``score`` and ``mixture``.

    The mixture lists the detected languages by descending share of words, with unrecognised text
    reported as ``und``. The score, from 0 to 1, is the primary language's share times its posterior
    probability against the languages outside the mixture. Ties are broken by the higher prior and
    then by language name.

    Predictions use only ``text``. If it is null or has no letters, or the model has no languages,
    the prediction is ``und`` with score 0. Texts are never truncated. Duplicate rows and rows with
    a null ``doc_id`` are preserved, and empty input gives empty output.
    """
    limit_arrow_batch_size(documents.sparkSession)
    return documents.select(
        "doc_id", _build_prediction_column(model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_share: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose combined share of ``languages`` is at least ``min_share``.

    ``languages`` defaults to all languages in the model, which drops texts that have no letters or
    are largely in an unknown language, and keeps those that mix known languages. If the model has
    no languages, the default drops only texts without letters.
    """
    if languages is None and not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    limit_arrow_batch_size(documents.sparkSession)
    target_languages = list(model.languages if languages is None else languages)
    scored = documents.select(
        F.struct("*").alias("document"), _build_prediction_column(model).alias("found")
    )
    components = F.filter("found.mixture", lambda x: x["lang"].isin(target_languages))
    total_share = F.aggregate(components, F.lit(0.0), lambda acc, x: acc + x["share"])
    return scored.where(total_share >= min_share).select("document.*")


def _hash_ngrams(
    words: Sequence[bytes], bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram hashes by order and position, word start offsets, and letter counts per word.

    A word's positions are its leading boundary and its characters. N-grams never span words.
    """
    text = b"\n".join([b"", *words, b""]).decode(errors="replace").lower()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    is_boundary = code_points == ord("\n")
    starts = np.flatnonzero(is_boundary)
    letter_counts = np.diff(
        np.cumsum(np.strings.isalpha(code_points.view("U1")))[starts]
    )
    features = np.empty((NGRAM_ORDERS, len(code_points) - 1), np.intp)
    prev_hashes = np.zeros(len(code_points), np.uint32)
    for order in range(NGRAM_ORDERS):
        hashes = (
            (prev_hashes[1:] ^ prev_hashes[1:] >> 15) + code_points[:-1]
        ) * _HASH_MULTIPLIER
        features[order] = hashes >> (32 - bits)
        prev_hashes[:-1] = hashes
        prev_hashes[is_boundary] = ~np.uint32(order << 21)
    return features, starts[:-1], letter_counts


def _count_ngrams(
    languages: Sequence[str], bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((len(languages), 1 << bits))
    counts_by_language = dict(zip(languages, totals))
    for batch in batches:
        for language in batch["lang"].unique():
            counts = counts_by_language[language.as_py()]
            for chunk in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words, indices = dictionary_encode_words(tokenize_batch(chunk).values)
                features, starts, letter_counts = _hash_ngrams(words, bits)
                word_counts = np.bincount(indices, minlength=len(words)) * (
                    letter_counts > 0
                )
                weights = np.repeat(
                    word_counts.astype(float), np.diff(starts, append=features.shape[1])
                )
                for hashes in features:
                    counts += np.bincount(hashes, weights, len(counts))
    for row, counts in enumerate(totals):
        nonzero = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch({"cell": row << bits | nonzero, "n": counts[nonzero]})


def _build_prediction_column(model: LanguageModel) -> Column:
    schema = StructType.fromDDL(_PREDICTION_SCHEMA)
    arrow_type = to_arrow_type(schema)
    slice_bytes = SLICE_BYTES // max(len(model.languages) // _LANGUAGES_PER_SLICE, 1)

    @F.arrow_udf(schema)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = iter_text_slices(texts, slice_bytes)
        predictions = (
            pred for chunk in chunks for pred in _predict_texts(model, chunk)
        )
        return pa.array(predictions, arrow_type)

    return predict("text")


def _predict_texts(model: LanguageModel, texts: Sequence[bytes]) -> Iterator[tuple]:
    words = tokenize_batch(texts)
    unique_words, indices = dictionary_encode_words(words.values)
    features, starts, letter_counts = _hash_ngrams(unique_words, model.feature_bits)
    log_lik = np.empty((len(unique_words), len(model.languages) + 1), np.float32)
    for lang_idx, log_probs in enumerate(model.log_probabilities):
        # N-gram orders are highly correlated, so average them instead of summing.
        log_lik[:, lang_idx] = np.add.reduceat(log_probs[features].mean(axis=0), starts)
    log_lik[:, -1] = (
        np.diff(starts, append=features.shape[1]) * -model.feature_bits * np.log(2)
    )
    log_lik -= log_lik.max(axis=1, keepdims=True)
    np.maximum(log_lik, -_MAX_EVIDENCE, out=log_lik)
    word_weights = np.ceil(letter_counts / _LETTERS_PER_WORD)
    for word_ids, word_counts in map(np.unique_counts, words.by_text(indices)):
        weights = word_weights[word_ids] * word_counts
        if model.languages and weights.any():
            yield _predict_from_likelihoods(
                model, log_lik.take(word_ids, axis=0).astype(float), weights
            )
        else:
            yield UNDETERMINED, 0.0, []


def _predict_from_likelihoods(
    model: LanguageModel, log_lik: np.ndarray, weights: np.ndarray
) -> tuple:
    """Predict the language, score and mixture from a word-by-component log-likelihood matrix."""
    log_joint = weights @ log_lik + np.append(model.log_priors, model.log_priors.min())
    shares = _choose_mixture(log_lik, weights, int(log_joint.argmax()))
    lang_indices = range(len(model.languages))
    primary = max(lang_indices, key=lambda i: (shares.get(i, 0.0), log_joint[i]))
    candidates = [i for i in range(len(log_joint)) if i == primary or i not in shares]
    posterior = np.exp(log_joint[primary] - np.logaddexp.reduce(log_joint[candidates]))
    labels = (*model.languages, UNDETERMINED)
    mixture = [
        (labels[i], shares[i]) for i in sorted(shares, key=shares.get, reverse=True)
    ]
    return (
        labels[primary],
        min(shares.get(primary, 0.0) * float(posterior), 1.0),
        mixture,
    )


def _choose_mixture(
    log_lik: np.ndarray, weights: np.ndarray, initial: int
) -> dict[int, float]:
    """Add components to ``initial`` while penalised likelihood improves; return their shares."""
    penalty = _PENALTY * np.log(2 + weights.sum())
    selected = [initial]
    shares = np.ones(1)
    current_log_lik = log_lik[:, initial]
    while True:
        max_gain = weights @ np.maximum(log_lik - current_log_lik[:, None], 0)
        max_gain[selected] = 0
        for candidate in np.argsort(-max_gain)[: (max_gain > penalty).sum()].tolist():
            likelihoods = np.exp(log_lik[:, [*selected, candidate]])
            new_shares = _fit_mixture_weights(
                likelihoods, weights, np.append(0.9 * shares, 0.1)
            )
            new_log_lik = np.log(likelihoods @ new_shares)
            if weights @ (new_log_lik - current_log_lik) > penalty:
                selected = [*selected, candidate]
                shares = new_shares
                current_log_lik = new_log_lik
                break
        else:
            return dict(zip(selected, shares.tolist()))


def _fit_mixture_weights(
    likelihoods: np.ndarray, weights: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Fit shares by expectation-maximisation, updating each to its mean per-word responsibility."""
    weights = weights / weights.sum()
    while True:
        updated = shares * (weights / (likelihoods @ shares) @ likelihoods)
        if np.abs(updated - shares).max() < _TOLERANCE:
            return updated
        shares = updated
