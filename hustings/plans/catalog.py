"""Registry of named queries, for tools that look them up by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hustings.plans import (
    audiences,
    creatives,
    funders,
    ingestion,
    lifecycle,
    platforms,
    publishing,
    reporting,
    spend,
    steps,
    streams,
)

_QUERY_MODULES = (
    ingestion,
    publishing,
    reporting,
    funders,
    spend,
    creatives,
    audiences,
    lifecycle,
    platforms,
    streams,
    steps,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
