"""Word tokenization for Spark columns and for Arrow batches inside a task.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased,
so tokenization does not depend on the locale or Unicode version. Null text produces no words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLICE_BYTES = 2 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokenize_column(text: Column) -> Column:
    """Tokenize ``text`` into an array of words."""
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def tokenize_text(text: bytes) -> list[bytes]:
    """Tokenize a single UTF-8 text into words."""
    return text.translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class TokenizedBatch:
    """A flat array of the words in a batch of texts, with the boundaries between texts."""

    values: pa.Array
    bounds: np.ndarray

    def by_text(self, word_values: np.ndarray) -> list[np.ndarray]:
        """Split an array with one entry per word into one array per text."""
        return np.split(word_values, self.bounds)


def tokenize_batch(texts: Sequence[bytes]) -> TokenizedBatch:
    """Tokenize one or more UTF-8 texts without allocating a Python object per word."""
    normalized = b" ".join(texts).translate(_NORMALIZATION_TABLE)
    starts, ends = find_true_runs(np.frombuffer(normalized, np.uint8) != _SPACE)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(normalized.translate(None, b" ")),
    ]
    text_starts = np.cumsum([len(text) + 1 for text in texts[:-1]], dtype=np.int64)
    return TokenizedBatch(
        pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
        np.searchsorted(starts, text_starts),
    )


def word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word in ``text``."""
    return find_true_runs(
        np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8) != _SPACE
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def dictionary_encode_words(words: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return the distinct words and each input word's index into them.

    Most processing only needs to run on the distinct words.
    """
    encoded = words.dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session already sets a limit.

    Spark's default batches hold up to 64 MB. They are copied several times off-heap, and executors
    retain much of that memory. The setting is not restored because DataFrames are evaluated lazily.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts in lists of about ``slice_bytes`` to bound memory usage."""
    buffer, buffered_bytes = [], 0
    for value in texts.cast(pa.large_binary()):
        buffer.append(value.as_py() or b"")
        buffered_bytes += len(buffer[-1])
        if buffered_bytes >= slice_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer
