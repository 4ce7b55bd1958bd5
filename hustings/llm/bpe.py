"""Encode texts to byte-level BPE token ids and decode them, without a shuffle.

No merge can join two bytes that are never adjacent in any token, so such a pair is a token boundary
in every context. Together with the pre-tokenizer's word boundaries, these split a text into short
fragments that can be encoded independently. Each task encodes every distinct fragment once and
concatenates the results. The ids match those produced by the ``tokenizers`` library.
"""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from hustings.llm.bpe_vocabulary import BpeVocabulary
from hustings.llm.words import (
    limit_arrow_batch_size,
    dictionary_encode_words,
    iter_text_slices,
)

ID_BYTES = 4
# A task clears its cache of encoded fragments once it exceeds this size.
MAX_CACHE_BYTES = 48 << 20

_CACHE_ENTRY_BYTES = 128
_UNSEEN, _LETTER, _NUMBER, _OTHER, _WHITE = range(5)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def encode_texts(documents: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    No special tokens are added, but any that appear literally in a text are encoded to their ids.
    Texts are never truncated. Null or empty texts produce no ids, and invalid UTF-8 is read as the
    replacement character. Merges of equal rank are applied left to right. Duplicate rows and rows
    with a null ``doc_id`` are preserved, other columns are ignored, and empty input gives empty
    output. No shuffle is required.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(vocabulary)
        encoder = FragmentEncoder(vocabulary)
        for batch in batches:
            ids = []
            for chunk in iter_text_slices(batch["text"]):
                fragments, bounds = pre_tokenizer.fragments(chunk)
                unique_fragments, indices = dictionary_encode_words(fragments)
                ids.append(
                    _concat_ranges(
                        encoder.encode(unique_fragments).take(indices), bounds
                    )
                )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pa.concat_arrays(ids)}
            )

    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    encoded = texts.mapInArrow(encode, "doc_id long, ids binary")
    return encoded.selectExpr(
        "doc_id", f"length(ids) DIV {ID_BYTES} AS n_tokens", "ids"
    )


def decode_ids(
    encoded: DataFrame, vocabulary: BpeVocabulary, skip_special_tokens: bool = False
) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing one.

    Null ``ids`` decode to an empty string, and unknown ids are skipped. Invalid UTF-8, such as a
    partial character at either end of a truncated sequence, becomes the replacement character.
    """
    unknown_id = len(vocabulary.spellings) - 1
    token_bytes = vocabulary.spellings
    skipped_ids = vocabulary.special_ids * skip_special_tokens

    @F.arrow_udf("string")
    def decode(packed_ids: pa.Array) -> pa.Array:
        texts = []
        for chunk in iter_text_slices(packed_ids):
            ids = np.minimum(np.frombuffer(b"".join(chunk), "<u4"), unknown_id)
            ids[np.isin(ids, skipped_ids)] = unknown_id
            bounds = np.cumsum([0, *map(len, chunk)]) // ID_BYTES
            raw_texts = _concat_ranges(token_bytes.take(ids), bounds).to_pylist()
            texts += [text.decode(errors="replace") for text in raw_texts]
        return pa.array(texts, pa.string())

    limit_arrow_batch_size(encoded.sparkSession)
    return encoded.withColumn("text", decode("ids"))


class PreTokenizer:
    """Splits texts at boundaries that no token can span."""

    def __init__(self, vocabulary: BpeVocabulary) -> None:
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._joinable = vocabulary.joinable
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def fragments(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all fragments and the offsets that delimit each text within it."""
        texts = [text.decode(errors="replace").encode() for text in texts]
        joined = b"".join(texts)
        starts = np.cumsum([0, *map(len, texts)]).tolist()
        matches_by_text = (
            self._added.finditer(joined, *bounds) for bounds in pairwise(starts)
        )
        added_spans = [match.span() for matches in matches_by_text for match in matches]
        forced_splits = np.zeros(len(joined) + 1, bool)
        forced_splits[starts + [offset for span in added_spans for offset in span]] = (
            True
        )
        splits = self._word_cuts(joined, forced_splits)
        data = np.frombuffer(joined, np.uint8)
        splits[1:-1] |= ~self._joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        for start, end in added_spans:
            splits[start + 1 : end] = False
        offsets = np.flatnonzero(splits)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
        fragments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return fragments, np.searchsorted(offsets, starts)

    def _word_cuts(self, joined: bytes, forced_splits: np.ndarray) -> np.ndarray:
        """Return a mask over byte offsets marking ``forced_splits`` and word boundaries.

        The pre-tokenizer separates runs of letters, numbers, whitespace and other characters. The
        last whitespace character before a word is split from its run, and prefixes the word if it
        is a space. An English contraction is split off if its apostrophe follows a boundary.
        """
        code_points = np.frombuffer(joined.decode().encode("utf-32-le"), "<u4")
        char_offsets = np.flatnonzero(np.frombuffer(joined, np.uint8) & 0xC0 != 0x80)
        categories = self._kinds_of(code_points)
        is_whitespace = categories == _WHITE
        starts_word = forced_splits[char_offsets]
        is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~starts_word[1:]
        starts_word[1:] |= (categories[1:] != categories[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        starts_word[:-1] |= is_last_whitespace
        splits = forced_splits.copy()
        splits[char_offsets] = starts_word
        for start, end in map(re.Match.span, _CONTRACTION.finditer(joined)):
            if splits[start] and not forced_splits[start + 1 : end].any():
                splits[start + 1 : end], splits[end] = False, True
        return splits

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Categorize code points, probing ``tokenizers`` once each to match its Unicode version."""
        categories = self._kinds[code_points]
        unseen = np.unique(code_points[categories == _UNSEEN]).tolist()
        for code in unseen:
            probes = zip("a1!", (_LETTER, _NUMBER, _OTHER))
            matches = (
                category
                for probe, category in probes
                if len(self._split(probe + chr(code))) == 1
            )
            self._kinds[code] = next(matches, _WHITE)
        return self._kinds[code_points] if unseen else categories


class FragmentEncoder:
    """Encodes fragments to packed token ids and caches the results."""

    def __init__(self, vocabulary: BpeVocabulary) -> None:
        merges = vocabulary.merges.tolist()
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = [merged for _, _, merged in merges]
        self._byte_ids = vocabulary.byte_ids
        self._added = vocabulary.added
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, fragments: Sequence[bytes]) -> pa.Array:
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        get_cached = self._known.get
        return pa.array(
            [get_cached(frag) or self._learn(frag) for frag in fragments],
            pa.large_binary(),
        )

    def _learn(self, fragment: bytes) -> bytes:
        ids = (
            [self._added[fragment]]
            if fragment in self._added
            else self._merge(fragment)
        )
        packed_ids = self._known[fragment] = struct.pack(f"<{len(ids)}I", *ids)
        self._known_bytes += _CACHE_ENTRY_BYTES + len(fragment) + len(packed_ids)
        return packed_ids

    def _merge(self, fragment: bytes) -> list[int]:
        """Apply merges in rank order, using a heap to stay O(n log n) on very long fragments."""
        get_rank = self._ranks.get
        ids = [None, *map(self._byte_ids.__getitem__, fragment), None]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        ranks = enumerate(map(get_rank, pairwise(ids)))
        heap = [(rank, pos) for pos, rank in ranks if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((ids[pos], ids[right])) != rank:
                continue
            ids[pos], ids[right] = self._merged[rank], None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in prev_pos[pos], pos:
                if (rank := get_rank((ids[left], ids[next_pos[left]]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return [id_ for id_ in ids if id_ is not None]


def _concat_ranges(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the large binary ``values`` between each pair of consecutive ``bounds``."""
    _, offsets, data = values.buffers()
    buffers = [None, pa.py_buffer(np.frombuffer(offsets, np.int64)[bounds]), data]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
