"""Index landed response files by poll batch, so that a job opens only the files it needs.

A file is identified by its path, size and modification time, so a rewritten file counts as new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.schemas import ARCHIVE_PAGES
from hustings.sources.scratch import Scratch
from hustings.sources.tables import TableFolder

_FILE_PATH_COLUMN = "_metadata.file_path"


def index_new_files(
    source: TableFolder, index: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the rows missing from ``index``, one per file and batch.

    An empty file has a null ``batch_id``. Indexed files are listed but not opened, and only the
    ``batch_id`` column is read from new files.
    """
    all_files = source.spark.read.load(
        source.folders(ARCHIVE_PAGES), "binaryFile", recursiveFileLookup=True
    ).selectExpr(
        f"{_FILE_PATH_COLUMN} AS file", "length AS size", "modificationTime AS modified"
    )
    new_files = scratch.keep(all_files.join(index, all_files.columns, "left_anti"))
    if new_files.isEmpty():
        return index.limit(0)
    file_batches = (
        filter_pages_by_files(source, new_files)
        .selectExpr(f"{_FILE_PATH_COLUMN} AS file", "batch_id")
        .distinct()
    )
    return scratch.keep(new_files.join(file_batches, "file", "left"))


def filter_pages_by_files(source: TableFolder, files: DataFrame) -> DataFrame:
    """Return the responses stored in ``files``. Spark prunes other files when planning the scan."""
    paths = [row["file"] for row in files.select("file").distinct().collect()]
    return source.read(ARCHIVE_PAGES).filter(F.col(_FILE_PATH_COLUMN).isin(paths))
