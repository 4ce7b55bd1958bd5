"""Read JSON Lines tables in which any line may have been truncated by an interrupted writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.parsing import json_object
from hustings.schemas import QUARANTINED_LINES, Table


def parse_json_lines(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Parse each non-blank line into a table ``row``, with a rejection ``reason`` if invalid.

    The whole line is validated, so the result does not depend on which columns are read later.
    The source ``file`` and raw ``line`` are kept only for rejected lines.
    """
    missing_required = (
        " OR ".join(f"row.{name} IS NULL" for name in table.required) or "false"
    )
    reason = F.when(F.isnull("row"), "unreadable_line").when(
        F.expr(missing_required), "missing_value"
    )
    return (
        spark.read.text(path)
        .filter(F.col("value").rlike(r"\S"))
        .selectExpr("_metadata.file_path AS file", "value AS line")
        .withColumn("row", json_object("line", f"struct<{table.ddl}>"))
        .withColumn("reason", reason)
        .withColumns(
            {
                name: F.when(F.isnotnull("reason"), F.col(name))
                for name in ("file", "line")
            }
        )
    )


def select_valid_rows(parsed_lines: DataFrame) -> DataFrame:
    """Return the parsed rows that passed validation."""
    return parsed_lines.filter("reason IS NULL").select("row.*")


def select_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their source file and rejection reason."""
    return parsed_lines.filter("reason IS NOT NULL").select(*QUARANTINED_LINES.columns)
