"""Helpers for building small test corpora, plus a reference word splitter. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "fingerprint key draw shard slot score rank range start length document scan found earlier "
    "node size count kept class_id all words total host path rule verdict content payload tile "
    "weight n_words n_features keys position row digit block offset bag norm members term n_tokens"
).split()

_SYLLABLES = {
    "aa": "ka ki ko na ni no ta ti to ma mi mo".split(),
    "bb": "str sch ung ein ber lich ver pf ö ß ach tz".split(),
    "cc": "жи ло во ра не ст пр ка ый ов ен ть".split(),
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in padded], DOCUMENTS_SCHEMA
    )


def with_clashing_columns(table: DataFrame) -> DataFrame:
    return table.withColumns(
        {name: F.lit(name) for name in [*CLASHING_COLUMNS, "odd.name"]}
    )


def read_tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
