"""Read input tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings.schemas import Table
from hustings.sources.parquet_folders import read_folders
from hustings.sources.warehouse import Warehouse


class TableFolder:
    """Reader for the tables under ``root``, each a Parquet dataset named ``<name>.parquet``.

    If ``root`` is a warehouse, its committed tables are read instead.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._committed = Warehouse(spark, str(root))

    def folders(self, table: Table) -> list[str]:
        """Return the folders that contain a table's data."""
        if self._committed.has(table):
            return self._committed.folders(table)
        return [f"{self._committed.root}/{table.name}.parquet"]

    def has_state(self, table: Table) -> bool:
        """Return whether the table has a committed state table that selects its row versions."""
        return table.state is not None and self._committed.has(table.state)

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        if self._committed.has(table):
            return self._committed.read(table)
        return read_folders(self.spark, table.ddl, self.folders(table))

    def read_as_found(self, table: Table) -> DataFrame:
        """Read a table with the schema inferred from its files, for schema validation.

        If the table has a state table, use the declared schema, as the state was built with it.
        """
        folders = self.folders(table)
        if not folders or self.has_state(table):
            return self.read(table)
        return self.spark.read.parquet(*folders)
