"""Compare named queries with their reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from hustings.plans.catalog import named_queries
from hustings.plans.statements import has_statement, statement
from tests.comparison import assert_same_rows, run_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_statement(name)]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dirs, awkward_dir, empty_dir
) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since each is too small to use all cores."""
    data_dirs = {
        "sample": str(sample_dirs / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def check_query(name: str, tables: str) -> None:
        result = QUERIES[name](spark, data_dirs[tables])
        if has_statement(name):
            assert_same_rows(result, run_sql(data_dirs[tables], statement(name)))
        else:
            assert (result.toArrow().num_rows == 0) == (tables == "empty")

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item.nodeid: pool.submit(check_query, **item.callspec.params)
        for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_query_without_sql_returns_rows_unless_tables_are_empty(
    request, comparisons, name, tables
):
    comparisons[request.node.nodeid].result()


def test_docs_list_every_query_with_its_docstring_summary():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    lines = (
        f"| `{name}` | {query.__doc__.splitlines()[0]} |"
        for name, query in QUERIES.items()
    )
    assert [line for line in lines if line not in docs] == []
