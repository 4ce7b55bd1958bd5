"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hustings.llm.words import (
    limit_arrow_batch_size,
    dictionary_encode_words,
    iter_text_slices,
)

ID_BYTES = 4
MAX_CACHE_BYTES = 48 << 20

_CACHE_ENTRY_BYTES = 128
# Latin, Greek and Cyrillic letters. Unicode normalization never composes adjacent ones.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\r", b"   ")
_PUNCTUATION = '.,;:!?)"#$%&*+=@^~'
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))
_PROBE_TEXT = (
    "It's 12.5 km, or  so...\tSaid\r\nthe Café's owner (twice), e.g. here."
    + "".join(f" so{mark} café{mark}{mark}" for mark in _PUNCTUATION)
).encode()


def token_pieces(
    documents: DataFrame,
    tokenizer_json: str,
    eos_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of ``max_length`` tokens.

    The last piece may be shorter. Returns ``doc_id``, zero-based ``piece``, ``start`` and ``length``
    in tokens, and ``ids`` as little-endian unsigned 32-bit integers. ``tokenizer_json`` is the content
    of a ``tokenizers`` file, applied without special tokens, padding or truncation.

    ``by_word`` tokenizes each distinct word once per task, which is several times faster. It needs a
    tokenizer that discards whitespace and splits letters from trailing punctuation, and raises
    ``ValueError`` if a probe text shows otherwise.

    A null text is treated as empty and yields only the EOS token. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows. There is no shuffle.
    """
    if by_word and (probe := _Encoder(tokenizer_json)).by_word(
        [_PROBE_TEXT]
    ) != probe.whole([_PROBE_TEXT]):
        raise ValueError("this tokenizer cannot be applied word by word")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core, so extra threads would only cause CPU contention.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _Encoder(tokenizer_json)
        encode = encoder.by_word if by_word else encoder.whole
        eos = eos_id.to_bytes(ID_BYTES, "little")
        bytes_per_piece = max_length * ID_BYTES
        for batch in batches:
            # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()
            row_offset = 0
            for chunk in iter_text_slices(batch["text"]):
                pieces = [
                    (
                        row_index,
                        offset // bytes_per_piece,
                        ids[offset : offset + bytes_per_piece],
                    )
                    for row_index, ids in enumerate(
                        (ids + eos for ids in encode(chunk)), row_offset
                    )
                    for offset in range(0, len(ids), bytes_per_piece)
                ]
                row_indices, piece_indices, packed_ids = zip(*pieces)
                row_offset += len(chunk)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(pa.array(row_indices)),
                        "piece": pa.array(piece_indices, pa.int32()),
                        "ids": pa.array(packed_ids, pa.binary()),
                    }
                )

    limit_arrow_batch_size(documents.sparkSession)
    texts_df = documents.select(F.col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        tokenize_partition, "doc_id long, piece int, ids binary"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_length}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


class _Encoder:
    """Encodes UTF-8 texts as packed token ids."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._spellings = dict(self._letter_spellings())
        self._letters = frozenset(map(chr, self._spellings))
        self._split_word = self._tokenizer.model.tokenize
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def whole(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        words, word_offsets = _pretokenize(texts)
        vocab, indices = dictionary_encode_words(words)
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        get_cached = self._known.get
        encoded = [get_cached(word) or self._learn(word) for word in vocab]
        ids = pa.array(encoded, pa.large_binary()).take(indices)
        _, offsets_buffer, data_buffer = ids.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64)[word_offsets].tolist()
        return [
            data_buffer[start:end].to_pybytes() for start, end in pairwise(text_offsets)
        ]

    def _learn(self, word: bytes) -> bytes:
        """Encode and cache a word. Plain-letter words skip the costlier normalizer and pre-tokenizer."""
        text = word.removeprefix(b" ").decode(errors="replace")
        if self._letters.issuperset(text):
            ids = [
                token.id for token in self._split_word(text.translate(self._spellings))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = self._known[word] = array("I", ids).tobytes()
        self._known_bytes += _CACHE_ENTRY_BYTES + len(word) + len(packed_ids)
        return packed_ids

    def _letter_spellings(self) -> Iterator[tuple[int, str]]:
        """Yield the code point and normalized form of each letter that does not split a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if None in (normalizer, pre_tokenizer) or any(
            token.content.isalpha() for token in added_tokens
        ):
            return
        for letter in _LETTERS:
            match pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a")
            ):
                case [(word, _)] if word[0] == word[-1] == "a":
                    yield ord(letter), word[1:-1]


def _pretokenize(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts before ASCII whitespace and between a Latin-1 letter and a punctuation mark.

    Words keep their leading space so that the split is zero-copy. Also returns the index of each
    text's first word, followed by the total word count.
    """
    joined = b" ".join([b"", *texts, b""]).translate(_WHITESPACE_TO_SPACE)
    utf8_bytes = np.frombuffer(joined, np.uint8)
    punct_positions = np.flatnonzero(
        np.frombuffer(joined.translate(_IS_PUNCTUATION), bool)
    )
    prev_lower = utf8_bytes[punct_positions - 1] | 0x20
    # All characters with UTF-8 lead byte C3 are letters, except the multiplication and division signs.
    is_accented = (utf8_bytes[punct_positions - 2] == 0xC3) & (prev_lower != 0xB7)
    is_word_start = utf8_bytes == ord(" ")
    is_word_start[punct_positions] = (prev_lower - ord("a") < 26) | is_accented
    offsets = np.flatnonzero(is_word_start)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words, np.searchsorted(offsets, text_starts)
