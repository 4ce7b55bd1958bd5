"""A byte-level BPE vocabulary, stored as compact arrays that are sent to every task."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class BpeVocabulary:
    """Tokenizer lookup tables used for encoding and decoding.

    Attributes:
        spellings: Token bytes indexed by id, plus a final empty entry for unknown ids.
        byte_ids: The token id of each byte value.
        merges: One (left id, right id, merged id) row per merge, highest priority first.
        added: The id of each added token. These are matched before any other tokenization.
        special_ids: The ids of the added tokens that can be skipped when decoding.
        joinable: Whether a byte pair is adjacent in any token, indexed by ``first * 256 + second``.
    """

    spellings: pa.Array
    byte_ids: tuple[int, ...]
    merges: np.ndarray
    added: dict[bytes, int]
    special_ids: tuple[int, ...]
    joinable: np.ndarray


def read_vocabulary(tokenizer_json: str | bytes) -> BpeVocabulary:
    """Parse ``tokenizers`` JSON, raising ``ValueError`` unless it is plain byte-level BPE."""
    config = json.loads(tokenizer_json)
    if unsupported := _find_unsupported_features(config):
        raise ValueError(
            f"not a plain byte-level BPE tokenizer: see its {', '.join(unsupported)}"
        )
    ids = config["model"]["vocab"]
    added_tokens = config["added_tokens"]
    alphabet = _byte_alphabet()
    to_latin1 = {ord(symbol): byte for byte, symbol in enumerate(alphabet)}
    token_bytes = {
        id_: token.translate(to_latin1).encode("latin-1") for token, id_ in ids.items()
    }
    byte_pairs = {
        pair for token in token_bytes.values() for pair in zip(token, token[1:])
    }
    joinable = np.zeros(1 << 16, bool)
    joinable[[first << 8 | second for first, second in byte_pairs]] = True
    token_bytes |= {token["id"]: token["content"].encode() for token in added_tokens}
    merges = config["model"]["merges"]
    merges = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    return BpeVocabulary(
        pa.array(
            [token_bytes.get(id_, b"") for id_ in range(max(token_bytes) + 2)],
            pa.large_binary(),
        ),
        tuple(ids[symbol] for symbol in alphabet),
        np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in merges],
            np.int32,
        ),
        {token["content"].encode(): token["id"] for token in added_tokens},
        tuple(token["id"] for token in added_tokens if token["special"]),
        joinable,
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, else the next unused code point from 256."""
    substitutes = map(chr, range(256, 512))
    symbols = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in symbols
    ]


def _find_unsupported_features(config: dict[str, Any]) -> list[str]:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    match_flags = ("single_word", "lstrip", "rstrip")
    unsupported = {
        "normalizer": config["normalizer"],
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True),
        "model": model.get("type") != "BPE"
        or any(map(model.get, model_options))
        or not model["vocab"].keys() >= set(_byte_alphabet()),
        "added_tokens": any(
            token[flag] for token in config["added_tokens"] for flag in match_flags
        ),
    }
    return [
        section for section, is_unsupported in unsupported.items() if is_unsupported
    ]
