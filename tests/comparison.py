"""Helpers for comparing a Spark result with the equivalent DuckDB query."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a directory of Parquet tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(result: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Doubles are compared with a relative and absolute tolerance of 1e-9.
    """
    actual = result.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        elif actual[name] != expected[name]:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-double columns first, then by doubles cast to float32 to mask rounding error."""
    exact_cols = {
        field.name: table[field.name]
        for field in table.schema
        if field.type != pa.float64()
    }
    rounded_cols = {
        name: table[name].cast(pa.float32())
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table(exact_cols | rounded_cols)
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return table.take(indices)
