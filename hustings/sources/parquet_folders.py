"""Read and write Parquet tables with Hive-style ``column=value`` partitioning."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.schemas import BY_DELIVERY_MONTH, Table
from hustings.sources.files import Files

# The placeholder Spark uses in folder names for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def read_folders(spark: SparkSession, ddl: str, folders: Sequence[str]) -> DataFrame:
    """Read Parquet folders with a declared schema; return an empty DataFrame if none are given."""
    if not folders:
        return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{ddl}>>)) LIMIT 0")
    return spark.read.schema(ddl).parquet(*folders)


def read_partitioned(
    spark: SparkSession, table: Table, base_path: str, folders: Sequence[str]
) -> DataFrame:
    """Read a table with its partition columns appended, so that Spark can prune partitions.

    Folders outside ``base_path`` were registered without being rewritten, so their partition
    columns are computed from the data.
    """
    if not table.partitions:
        return read_folders(spark, table.ddl, folders)
    managed_paths = [path for path in folders if path.startswith(f"{base_path}/")]
    external_paths = [path for path in folders if not path.startswith(f"{base_path}/")]
    if not managed_paths:
        return read_folders(spark, table.ddl, external_paths).selectExpr(
            *_storage_exprs(table)
        )
    column_types = table.columns | {
        partition.column: partition.sql_type for partition in table.partitions
    }
    ddl = ", ".join(map(" ".join, column_types.items()))
    df = spark.read.schema(ddl).option("basePath", base_path).parquet(*managed_paths)
    if BY_DELIVERY_MONTH in table.partitions:
        df = _with_day_partition_pruning(df, managed_paths)
    df = df.selectExpr(*column_types)
    return (
        df.union(read_partitioned(spark, table, base_path, external_paths))
        if external_paths
        else df
    )


def write_partitioned(rows: DataFrame, table: Table, folder: str) -> list[str]:
    """Write the table's columns from ``rows`` to a new folder and return its leaf folders."""
    partition_columns = [partition.column for partition in table.partitions]
    writer = rows.selectExpr(*_storage_exprs(table)).write.partitionBy(
        partition_columns
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        folder
    )
    fs, leaf_paths = Files(rows.sparkSession, folder), [folder]
    for _ in partition_columns:
        leaf_paths = [
            f"{path}/{name}"
            for path in leaf_paths
            for name in fs.names(path)
            if "=" in name
        ]
    return leaf_paths


def find_affected_folders(
    rows: DataFrame, table: Table, base_path: str, folders: Sequence[str]
) -> list[str]:
    """Return the partition folders that ``rows`` map to, plus all folders outside ``base_path``."""
    partition_rows = rows.selectExpr(*_partition_exprs(table)).distinct().collect()
    partition_specs = {
        tuple(
            f"{column}={_NULL_PARTITION_VALUE if value is None else value}"
            for column, value in values
        )
        for values in (row.asDict().items() for row in partition_rows)
    }
    depth = len(table.partitions)
    return [
        path
        for path in folders
        if not path.startswith(f"{base_path}/")
        or tuple(path.rsplit("/", depth)[1:]) in partition_specs
    ]


def _partition_exprs(table: Table) -> list[str]:
    return [
        f"CAST({partition.value} AS {partition.sql_type}) AS {partition.column}"
        for partition in table.partitions
    ]


def _storage_exprs(table: Table) -> list[str]:
    partition_columns = {partition.column for partition in table.partitions}
    data_columns = (
        column for column in table.columns.items() if column[0] not in partition_columns
    )
    cast_exprs = [
        f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in data_columns
    ]
    return cast_exprs + _partition_exprs(table)


def _with_day_partition_pruning(rows: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Semi-join ``rows`` to a calendar so that day filters prune month partitions.

    The rows are unchanged, and the calendar has at most 31 rows per month. Catalyst propagates
    any filter on ``delivery_day`` to the calendar, and dynamic partition pruning then reads only
    the matching months.
    """
    months = sorted(
        {re.findall("/delivery_month=([^/]+)", path)[-1] for path in folders}
    )
    calendar = rows.sparkSession.sql(
        """
        SELECT delivery_month, explode(sequence(delivery_month, last_day(delivery_month))) AS day
        FROM (SELECT explode(try_cast(split(:months, ' ') AS ARRAY<DATE>)) AS delivery_month)
        """,
        {"months": " ".join(months)},
    ).withColumnRenamed("day", "delivery_day")
    return rows.join(
        F.broadcast(calendar), ["delivery_month", "delivery_day"], "left_semi"
    )
