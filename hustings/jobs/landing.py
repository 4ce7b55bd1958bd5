"""Loaders that validate files landed by users and crawlers and isolate malformed input."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hustings.operators.quality import DataQualityError, require_no_violations
from hustings.schemas import QUARANTINED_LINES, Table
from hustings.sources.csv_records import read_csv_records
from hustings.sources.json_lines import (
    select_rejected_lines,
    parse_json_lines,
    select_valid_rows,
)
from hustings.sources.label_sheet import is_readable
from hustings.sources.scratch import Scratch
from hustings.sources.warehouse import Warehouse, append_table

logger = logging.getLogger(__name__)


def load_json_lines(
    warehouse: Warehouse, path: str, table: Table, scratch: Scratch
) -> DataFrame:
    """Parse JSON Lines files once, quarantine any new invalid lines and return the valid rows."""
    parsed = scratch.keep(parse_json_lines(warehouse.spark, path, table))
    new_rejects = select_rejected_lines(parsed).subtract(
        warehouse.read(QUARANTINED_LINES)
    )
    if count := new_rejects.count():
        append_table(warehouse, QUARANTINED_LINES, new_rejects)
        logger.warning("%d lines of %s went to %s", count, path, QUARANTINED_LINES.name)
    return select_valid_rows(parsed)


def load_label_file(spark: SparkSession, path: str, scratch: Scratch) -> DataFrame:
    """Read the records of an edited worklist.

    An import overwrites all labels, so this raises :class:`DataQualityError` if the file is not
    UTF-8, is empty, or contains no loadable record.
    """
    undecodable = spark.read.text(path).filter("NOT is_valid_utf8(value)")
    require_no_violations(
        undecodable.selectExpr("left(value, 80) AS line"), f"{path} is not UTF-8"
    )
    sheet = scratch.keep(read_csv_records(spark, path, scratch))
    if not is_readable(sheet):
        raise DataQualityError(f"no record of {path} can be loaded as a label")
    return sheet
