"""Column expressions for ad text, links and funder names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATTERN = (
    r"\A(?:https?://)?+(?:www\.)?+([a-z0-9-]++(?:\.[a-z0-9-]++)++)(?:[/?#:]|\z)"
)

# Matches a trailing legal suffix, which does not help distinguish organisations.
_COMPANY_SUFFIX_PATTERN = r"(?:\A| )(?:ltd|limited)\z"


def words(text: Column | str) -> Column:
    """Split text into lower-case alphabetic tokens, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def search_words(text: Column | str) -> Column:
    """Split text into lower-case alphanumeric tokens, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def phrases(tokens: Column, n: int = 3) -> Column:
    """Return the distinct n-grams of ``tokens`` as space-separated strings."""
    ngram_count = F.greatest(F.size(tokens) - (n - 1), F.lit(0))
    ngrams = F.transform(
        F.slice(tokens, 1, ngram_count),
        lambda _, index: F.array_join(F.slice(tokens, index + 1, n), " "),
    )
    return F.array_distinct(ngrams)


def text_digest(*columns: str) -> Column:
    """Hash text columns to 32 bytes to reduce shuffle size; null and empty text hash differently."""
    encoded = ", ".join(
        f"coalesce(octet_length({name}) || ':' || {name}, '-')" for name in columns
    )
    return F.expr(f"unhex(sha2(concat({encoded}), 256))")


def link_domain(caption: Column | str) -> Column:
    """Extract the lower-case host, without ``www.``, from a link caption; null if there is none."""
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(caption)), _HOST_PATTERN, 1), F.lit("")
    )


def name_key(name: Column | str) -> Column:
    """Normalize a name: apply NFKC, lower-case it, and strip punctuation and any company suffix."""

    @F.pandas_udf("string")
    def normalize_nfkc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC")

    tokens = search_words(normalize_nfkc(name))
    return F.regexp_replace(F.array_join(tokens, " "), _COMPANY_SUFFIX_PATTERN, "")
