"""Jobs that initialise a warehouse, either empty or from existing tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.jobs.ingest import ingest_batch
from hustings.operators.relational import union_by_name
from hustings.operators.responses import polled_terms
from hustings.schemas import (
    PUBLISHED_TABLES,
    REPORT_TABLES,
    SEARCH_TERMS,
    STORE_TABLES,
    Table,
)
from hustings.sources.tables import TableFolder
from hustings.sources.warehouse import Warehouse


def create_tables(warehouse: Warehouse, terms: DataFrame, now: datetime) -> None:
    """Create any missing store, published and report tables and append each new search ``term``."""
    new_terms = (
        terms.select("term")
        .distinct()
        .join(warehouse.read(SEARCH_TERMS), "term", "anti")
    )
    with warehouse.transaction() as txn:
        txn.append(SEARCH_TERMS, new_terms.withColumn("date_added", F.lit(now)))
        for table in (*STORE_TABLES, *PUBLISHED_TABLES, *REPORT_TABLES):
            if table is not SEARCH_TERMS:
                txn.create(table)


def adopt_tables(
    warehouse: Warehouse, source: TableFolder, tables: Sequence[Table]
) -> None:
    """Register existing Parquet tables as the warehouse's initial versions, without copying them.

    Later versions are written to the warehouse; the source is never modified. Data is copied only
    for versioned ad tables from another warehouse, and then only the current version of each ad.
    """
    with warehouse.transaction() as txn:
        for table in tables:
            if source.has_state(table) and not warehouse.has(table):
                txn.overwrite(table, source.read(table))
            else:
                txn.create(table, source.folders(table))


def bootstrap_store(
    warehouse: Warehouse, pages: DataFrame, polls: DataFrame, now: datetime
) -> None:
    """Create the tables for a new installation and ingest its first polls."""
    create_tables(warehouse, polled_terms(polls).selectExpr("search_term AS term"), now)
    ingest_batch(warehouse, pages, polls)


def row_counts(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    counts = (
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in tables
    )
    return union_by_name(*counts)
