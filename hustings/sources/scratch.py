"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hustings.sources.files import Files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hustings-"))
    return sc.getCheckpointDir()


class Scratch:
    """A unique scratch directory under the shared checkpoint directory.

    As a context manager it is deleted on exit, which suits intermediate results that no returned
    DataFrame depends on. Otherwise cleanup is left to the checkpoint directory's retention policy.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self.path = f"{_scope.get() or get_checkpoint_dir(spark)}/hustings-{label}-{uuid.uuid4().hex}"

    def keep(self, df: DataFrame, read_as: StructType | None = None) -> DataFrame:
        """Write ``df`` and read it back to truncate lineage and get accurate size statistics."""
        output_path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(output_path)
        return self._spark.read.schema(read_as or df.schema).parquet(output_path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        Files(self._spark, self.path).remove(self.path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to scratch storage so that it can be reused without recomputation."""
    return Scratch(df.sparkSession, label).keep(df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Nest every :class:`Scratch` created in the block under one directory, deleted on exit."""
    with Scratch(spark, "scope") as scratch:
        token = _scope.set(scratch.path)
        try:
            yield
        finally:
            _scope.reset(token)
