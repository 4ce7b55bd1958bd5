"""Independent reference implementations of the named queries in DuckDB SQL over the input tables.

The SQL favours clear correctness over performance. Files in ``sql/`` declare dependencies with
two comment directives:

* ``-- uses: a, b`` exposes the results of files ``a`` and ``b`` as tables.
* ``-- with: t = c`` replaces table ``t`` with the result of file ``c`` in all dependencies.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("hustings.plans") / "sql"


def has_statement(name: str) -> bool:
    """Return whether a reference SQL file exists for the named query."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, including its dependencies as CTEs."""
    sql = _read_sql(name)
    ctes = {table: statement(source) for table, source in _parse_substitutions(sql)}
    _collect_dependencies(sql, ctes)
    ctes[name] = sql
    cte_sql = ",\n".join(
        f"{table} AS MATERIALIZED (\n{body})" for table, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}\n"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _parse_substitutions(sql: str) -> list[tuple[str, str]]:
    return re.findall(r"^-- with: (\w+) = (\w+)$", sql, re.MULTILINE)


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            dependency_sql = _read_sql(name)
            if _parse_substitutions(dependency_sql):
                dependency_sql = statement(name)
            else:
                _collect_dependencies(dependency_sql, ctes)
            ctes.setdefault(name, dependency_sql)
