"""Read and write CSV files for users and external systems, in a dialect that preserves any text."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hustings.schemas import Table
from hustings.sources.files import Files
from hustings.sources.label_sheet import SHEET_FIELDS

ROWS_PER_FILE = 10_000

# RFC 4180 quoting. With the default options, the parser would rewrite carriage returns inside
# fields and drop NUL characters next to quotes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_chunked_csv(
    df: DataFrame, path: str, columns: Iterable[str], rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write ``columns`` as CSV to a new folder, with a header and a row limit for each file."""
    writer = df.select(*columns).write
    writer.options(**CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=rows_per_file).csv(
        path
    )


def read_typed_csv(
    spark: SparkSession, path: str, table: Table, allow_any_line_ending: bool = False
) -> DataFrame:
    """Read CSV files with a table's schema, failing on a header mismatch or a malformed record.

    CSV cannot distinguish empty strings from null; both are read as null. Use
    ``allow_any_line_ending`` for external files; it also normalises line breaks inside fields.
    """
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    if allow_any_line_ending:
        del options["lineSep"]
    return spark.read.schema(table.ddl).options(**options).csv(path)


def write_worklist_csv(worklist: DataFrame, path: str) -> None:
    """Write a funder worklist, ordered by ``line_no``, to a single CSV file for manual labelling.

    An existing file at ``path`` is replaced only after the write completes.
    """
    fs = Files(worklist.sparkSession, path)
    staging_dir = f"{path}.{uuid.uuid4().hex}.draft"
    sorted_worklist = (
        worklist.repartition(1).sortWithinPartitions("line_no").select(*SHEET_FIELDS)
    )
    try:
        sorted_worklist.write.options(**CSV_OPTIONS).csv(staging_dir)
        (name,) = (name for name in fs.names(staging_dir) if name.endswith(".csv"))
        # The checksum would be moved with the file and cause reads to fail after a manual edit.
        fs.remove(f"{staging_dir}/.{name}.crc")
        fs.replace(f"{staging_dir}/{name}", path)
    finally:
        fs.remove(staging_dir)
