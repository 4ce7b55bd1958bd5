"""Sparse vectors, built from one row per entry to support any number of dimensions."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.sources.scratch import Scratch


def sparse_vectors(entries: DataFrame, key: str) -> DataFrame:
    """Build one ``vector`` of ``indices`` and ``values`` per ``key``, sorted by index.

    ``entries`` has the key, an integer ``index`` that is unique per key, and a ``value``.
    """
    ordered = F.sort_array(F.collect_list(F.struct("index", "value")))
    vector = F.struct(
        ordered["index"].alias("indices"), ordered["value"].alias("values")
    )
    return entries.groupBy(key).agg(vector.alias("vector"))


def feature_vectors(
    entries: DataFrame, key: str, size: int, scratch: Scratch
) -> DataFrame:
    """Materialize :func:`sparse_vectors` as a ``features`` column for MLlib estimators."""
    vector_structs = sparse_vectors(entries, key).selectExpr(
        key, f"struct(0Y AS type, {size} AS size, vector.*) AS features"
    )
    schema = StructType([vector_structs.schema[key]]).add("features", VectorUDT())
    return scratch.keep(vector_structs, read_as=schema)
