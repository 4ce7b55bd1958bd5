"""Materialize wide rows in a bucketed table so that joins shuffle only the narrow side."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.operators.relational import get_shuffle_partitions, union_by_name
from hustings.sources.scratch import Scratch

# The upper bits of ``monotonically_increasing_id`` hold the partition id of the generating task.
_WRITER_ID_EXPR = "shiftright(key, 33)"
# Spark's default maximum number of buckets per table.
_MAX_BUCKETS = 100_000


class MaterializedRows:
    """Writes ``rows`` to ``scratch`` without a shuffle, adding a unique ``key`` to each row.

    Rows are bucketed by the id of the writing task, which is encoded in the key. The table is
    dropped from the catalog once Spark has resolved it; its files last as long as ``scratch``.
    """

    def __init__(self, rows: DataFrame, scratch: Scratch) -> None:
        spark = rows.sparkSession
        table_name = f"pinned_{uuid.uuid4().hex}"
        self._buckets = min(get_shuffle_partitions(spark), _MAX_BUCKETS)
        keyed = rows.withColumn("key", F.monotonically_increasing_id())
        writer = keyed.withColumn("writer", F.expr(_WRITER_ID_EXPR)).write.bucketBy(
            self._buckets, "writer"
        )
        writer.saveAsTable(table_name, "parquet", path=f"{scratch.path}/{table_name}")
        try:
            self.rows = spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def join(self, other: DataFrame, *columns: str) -> DataFrame:
        """Inner-join the stored ``columns`` to ``other`` on ``key``, which must be unique there.

        A regular join would shuffle both sides. A union of co-partitioned inputs preserves their
        partitioning, so a window can match the rows while only ``other`` is shuffled.
        """
        # Without the alias, the table qualifier would make this column differ from the other side's.
        task = F.col("writer").alias("task")
        wide = self.rows.select(task, "key", F.struct(*columns).alias("stored"))
        narrow = other.selectExpr(
            f"{_WRITER_ID_EXPR} AS task", "key", "struct(*) AS decision"
        )
        unioned = union_by_name(wide, narrow.repartition(self._buckets, "task"))
        decision = F.first("decision", True).over(Window.partitionBy("task", "key"))
        joined = unioned.withColumn("decision", decision).dropna(
            subset=["stored", "decision"]
        )
        return joined.select("stored.*", "decision.*")
