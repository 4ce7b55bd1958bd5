"""Builders for small input tables. All ads, funders and responses in the tests are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hustings import schemas
from hustings.jobs.ingest import ingest_batch
from hustings.schemas import Table
from hustings.sources.warehouse import Warehouse

NOW = datetime(2019, 12, 12, 18, tzinfo=UTC)

INPUT_TABLES = (
    schemas.ARCHIVE_PAGES,
    schemas.POLL_BATCHES,
    schemas.RATE_RESPONSES,
    schemas.LABEL_SHEET,
    schemas.PLATFORM_DOWNLOADS,
    schemas.ADS,
    schemas.PUBLISHED_ADS,
    schemas.AD_REGIONS,
    schemas.AD_DEMOGRAPHICS,
    schemas.AD_KEYWORDS,
    schemas.SIGHTING_LOG,
    schemas.EXCHANGE_RATES,
    schemas.FUNDER_AFFILIATIONS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def day(month_day: str) -> date:
    """Parse ``MM-DD`` as a date in 2019."""
    return date.fromisoformat(f"2019-{month_day}")


def utc_time(month_day: str | None, hour: int = 12) -> datetime | None:
    """Return a UTC timestamp in 2019 as a naive datetime, matching what Spark returns."""
    return month_day and datetime.fromisoformat(f"2019-{month_day}T{hour:02d}")


def ad(
    ad_id: int, start: str | None = "09-01", stop: str | None = None, **columns
) -> dict:
    """Build a stored ad row that matches ``entry(ad_id)`` on all compared fields."""
    return {
        "id": ad_id,
        "snapshot_url": f"https://ads.example/?id={ad_id}",
        "delivery_start_time": utc_time(start),
        "delivery_stop_time": utc_time(stop),
        "currency": "GBP",
        "capture_date_time": utc_time("12-01"),
        "batch_id": 1,
        "uploaded": True,
        **columns,
    }


def label(
    funder: str | None, party: str | None = None, stance: str | None = None
) -> dict:
    return {
        "funding_entity": funder,
        "affiliation_party": party,
        "affiliation_brexit": stance,
    }


def rate(currency: str, month_day: str, gbp_value: float) -> dict:
    return {"currency": currency, "rate_date": day(month_day), "gbp_value": gbp_value}


def entry(ad_id: int, **fields) -> dict:
    """Build an ad in the archive API's response format."""
    url = f"https://archive.example/render/?id={ad_id}&view=full"
    return {"ad_snapshot_url": url, "currency": "GBP", **fields}


def page(batch_id: int, number: int, body: list | dict | str | None, **columns) -> dict:
    """Build a poll response row. A list body is nested under ``data``; a string is used as is."""
    payload = {"data": body} if isinstance(body, list) else body
    return {
        "response_id": batch_id * 1_000_000 + number,
        "batch_id": batch_id,
        "crawl_id": batch_id,
        "search_term": "vote",
        "page_no": number,
        "captured_at": datetime(2019, 12, 1 + batch_id % 30, 10, number % 60),
        "country": "GB",
        "ad_type": "POLITICAL_AND_ISSUE_ADS",
        "ad_status": "ACTIVE",
        "body": json.dumps(payload) if isinstance(payload, dict) else payload,
        **columns,
    }


def poll(batch_id: int, **columns) -> dict:
    """Build a row for a completed poll of active ads."""
    return {
        "id": batch_id,
        "start_time": datetime(2019, 12, 1 + batch_id % 30, 9),
        "end_time": datetime(2019, 12, 1 + batch_id % 30, 11),
        "active_only": True,
        "search_terms": ["vote"],
        **columns,
    }


def arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict] = ()) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows))


def overwrite_tables(
    warehouse: Warehouse, tables: Mapping[Table, Iterable[dict]]
) -> None:
    """Overwrite warehouse tables with the given rows."""
    with warehouse.transaction() as transaction:
        for table, rows in tables.items():
            transaction.overwrite(table, make_df(warehouse.spark, table, rows))


def ingest_pages(
    warehouse: Warehouse, pages: list[dict], polls: list[dict], **options
) -> list[int]:
    """Ingest responses and poll records, and return the IDs of the applied polls."""
    spark = warehouse.spark
    input_dfs = make_df(spark, schemas.ARCHIVE_PAGES, pages), make_df(
        spark, schemas.POLL_BATCHES, polls
    )
    return ingest_batch(warehouse, *input_dfs, **options)


def write_tables(directory: Path, tables: Mapping[Table, Iterable[dict]]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        rows = arrow_table(table, tables.get(table, ())).drop_columns(
            list(table.optional)
        )
        pq.write_table(rows, directory / f"{table.name}.parquet")
    return str(directory)


def write_to_inbox(inbox: Path, table: Table, rows: Iterable[dict]) -> str:
    """Write rows to a new inbox file with an mtime 30 days earlier than the previous file's."""
    inbox.mkdir(exist_ok=True)
    index = len(list(inbox.iterdir()))
    path = inbox / f"{index}.parquet"
    mtime = (NOW - timedelta(days=30 * index)).timestamp()
    pq.write_table(arrow_table(table, rows), path)
    os.utime(path, (mtime, mtime))
    return str(inbox)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override the Spark session configuration for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def unreadable(folders: Iterable[str | Path]) -> Iterator[None]:
    """Temporarily zero-fill the Parquet files in ``folders`` so that reading them fails.

    File sizes and timestamps are preserved, so directory listings are unchanged.
    """

    def overwrite_file(path: Path, content: bytes) -> None:
        original_stat = path.stat()
        path.write_bytes(content)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    files = [path for folder in folders for path in Path(folder).glob("*.parquet")]
    contents = [path.read_bytes() for path in files]
    assert files
    try:
        for path, content in zip(files, contents):
            overwrite_file(path, bytes(len(content)))
        yield
    finally:
        for path, content in zip(files, contents):
            overwrite_file(path, content)
