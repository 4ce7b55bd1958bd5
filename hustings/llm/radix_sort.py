"""Rank all rows of a table with a least-significant-digit radix sort.

The integer keys are concatenated into one composite key, using only the bits in which they vary.
Each pass is a stable counting sort on one digit: digit counts are computed per block of
consecutive rows, prefix sums over the counts give the start offset of each digit and block, and
the offsets give every row its new position. There is no sampling, no group exceeds a block and no
block exceeds one task's share of the rows, so duplicate or clustered keys do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.operators.relational import get_shuffle_partitions
from hustings.sources.scratch import Scratch, materialize

DIGIT_BITS = 12
BLOCK_ROWS = 1 << 20

_SIGN_BIT = -(1 << 63)


class _KeyField(NamedTuple):
    """One field of the composite key: an unsigned value and its width in bits."""

    value: Column
    bits: int


def radix_rank(
    df: DataFrame,
    keys: Sequence[Column],
    rank_col: str = "rank",
    digit_bits: int = DIGIT_BITS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a 1-based rank in the column ``rank_col``, ordered by ascending integer ``keys``.

    The first key is the most significant, and nulls sort last. Apply ``bitwise_not`` to a key to
    sort it in descending order. Ties get consecutive ranks in input order. An existing column
    named ``rank_col`` is replaced. Empty input gives empty output.
    """
    keyed = df.select(
        F.array(*(key.cast("long") for key in keys)).alias("keys"),
        F.monotonically_increasing_id().alias("position"),
        F.struct("*").alias("row"),
    )
    with Scratch(df.sparkSession, "radix-sort") as scratch:
        keyed = scratch.keep(keyed)
        block_rows = min(
            block_rows, keyed.count() // get_shuffle_partitions(df.sparkSession) + 1
        )
        *lower_digits, highest_digit = _digits(
            list(_fields(keyed, len(keys))), digit_bits
        )
        for digit in lower_digits:
            keyed = scratch.keep(_counting_sort_pass(keyed, digit, block_rows))
        ranked = materialize(
            _counting_sort_pass(keyed, highest_digit, block_rows), "ranked"
        )
    row = F.col("row").withField(rank_col, F.col("position") + 1)
    return ranked.select(row.alias("row")).select("row.*")


def _fields(keyed: DataFrame, num_keys: int) -> Iterator[_KeyField]:
    """Yield the fields of the composite key, least significant first."""
    keys = [F.col("keys")[index] for index in reversed(range(num_keys))]
    key_stats = (
        F.struct(F.min(key), F.max(key), F.bool_or(key.isNull())) for key in keys
    )
    for key, (low, high, has_null) in zip(keys, keyed.agg(*key_stats).first()):
        if low != high:
            bits = (high - low).bit_length()
            unsigned = key - low if bits < 64 else key.bitwiseXOR(_SIGN_BIT)
            yield _KeyField(F.coalesce(unsigned, F.lit(0)), bits)
        if has_null:
            yield _KeyField(key.isNull().cast("long"), 1)


def _digits(fields: Sequence[_KeyField], digit_bits: int) -> Iterator[Column]:
    """Split the fields into the fewest equal-width digits (at least one), lowest digit first."""
    total_bits = max(sum(field.bits for field in fields), 1)
    width = math.ceil(total_bits / math.ceil(total_bits / digit_bits))
    for digit_start in range(0, total_bits, width):
        digit, field_start = F.lit(0).cast("long"), 0
        for value, bits in fields:
            low = max(digit_start, field_start)
            high = min(digit_start + width, field_start + bits)
            if low < high:
                part = F.shiftrightunsigned(value, low - field_start).bitwiseAND(
                    (1 << high - low) - 1
                )
                digit = digit.bitwiseOR(F.shiftleft(part, low - digit_start))
            field_start += bits
        yield digit


def _counting_sort_pass(keyed: DataFrame, digit: Column, block_rows: int) -> DataFrame:
    """Set each row's ``position`` to its 0-based index after a stable sort on ``digit``."""
    bucketed = keyed.withColumns(
        {"digit": digit, "block": F.expr(f"position DIV {block_rows}")}
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("digit", "block").orderBy("position"))
        - 1
    )
    joined = bucketed.withColumn("ahead", local_rank).join(
        _offsets(bucketed), ["digit", "block"]
    )
    return joined.selectExpr("keys", "offset + ahead AS position", "row")


def _offsets(bucketed: DataFrame) -> DataFrame:
    """Compute the start offset of each (``digit``, ``block``) group.

    The offset counts the rows with a smaller digit, or with the same digit in an earlier block.
    The unpartitioned window and the broadcast hold only one row per digit value.
    """
    counts = bucketed.groupBy("digit", "block").agg(F.count("*").alias("n"))
    totals = counts.groupBy("digit").agg(F.sum("n").alias("n"))
    starts = totals.selectExpr("digit", "sum(n) OVER (ORDER BY digit) - n AS start")
    return counts.join(F.broadcast(starts), "digit").selectExpr(
        "digit",
        "block",
        "start + sum(n) OVER (PARTITION BY digit ORDER BY block) - n AS offset",
    )
