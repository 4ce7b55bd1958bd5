"""Test that ``assert_same_rows``, which most tests rely on, detects every kind of mismatch."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows

ROWS = {"name": ["a", "a", None], "amount": [1.0, None, 0.0]}


def test_ignores_row_order_and_floating_point_error(spark):
    expected = pa.table({"name": [None, "a", "a"], "amount": [0.0, None, 1 + 1e-13]})
    assert_same_rows(spark.createDataFrame(pa.table(ROWS)), expected)


@pytest.mark.parametrize(
    "difference",
    [
        {"name": ["a", "a", ""]},
        {"amount": [1.000001, None, 0.0]},
        {"amount": [1.0, float("nan"), 0.0]},
        {"amount": [1.0, 0.0, None]},
        {"amount": [1, None, 0]},
        {"name": ["a", None], "amount": [1.0, 0.0]},
    ],
)
def test_fails_on_value_type_or_row_count_mismatch(spark, difference):
    with pytest.raises(AssertionError):
        assert_same_rows(
            spark.createDataFrame(pa.table(ROWS)), pa.table(ROWS | difference)
        )
