"""A directory of Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, and a job that fails midway through an overwrite corrupts the
table. Every write therefore goes to a new folder, and a job commits by adding a small numbered
manifest under ``_commits`` that lists each table's current folders and the jobs' progress markers.
Until then, readers see the previous snapshot. Nothing is overwritten or deleted. A warehouse
supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import chain
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.schemas import ADS, MONTHLY_TABLES, PUBLISHED_ADS, Table
from hustings.sources.files import Files
from hustings.sources.parquet_folders import (
    find_affected_folders,
    read_folders,
    read_partitioned,
    write_partitioned,
)

Transform = Callable[[DataFrame], DataFrame]

CONCURRENT_WRITES = 8

# Name of the marker whose keys are the commit numbers that a job may still roll back to.
RESTORE_POINTS = "restore_points"


@dataclass(frozen=True)
class Commit:
    """A warehouse snapshot after one job. Folders are relative to the root, or full URIs."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)


class Warehouse:
    """The tables under ``root`` as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark, self.root)
        self._log = f"{self.root}/_commits"
        self._head = self._latest_commit()

    @property
    def commit_number(self) -> int:
        """The latest commit number, or 0 if there are no commits."""
        return self._head.number

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._head.folders

    def folders(self, table: Table) -> list[str]:
        """Return the table's current Parquet folders, for use by external readers."""
        return self._paths(table.name)

    def scan(self, table: Table) -> DataFrame:
        """Read the table's files, with the partition columns appended."""
        return read_partitioned(
            self.spark, table, f"{self.root}/{table.name}", self.folders(table)
        )

    def read(self, table: Table, derive: Transform = lambda rows: rows) -> DataFrame:
        """Return the table's committed rows, or an empty DataFrame if it was never written.

        Filtering a report on ``delivery_day`` prunes its monthly partitions.

        ``derive`` may add columns. It is applied before the join with the state table, so text
        columns that are needed only to compute a hash do not pass through that join.

        The state table has one row per ad, however small its files are, so it is never broadcast.
        Both sides are shuffled by ``id`` only, so a later join or aggregation by ad can reuse the
        partitioning.
        """
        if table.state is None or not self.has(table.state):
            df = self.scan(table)
            return derive(df.selectExpr(*table.columns) if table.partitions else df)
        content = derive(self.read(table.content))
        state = self.read(table.state).hint("merge")
        # Avoid eqNullSafe here: Spark would add the version to the shuffle key.
        both_null = content["version"].isNull() & state["version"].isNull()
        same_version = F.coalesce(content["version"] == state["version"], both_null)
        join_condition = (content["id"] == state["id"]) & same_version
        output_cols = [name for name in content.columns if name != "version"]
        state_cols = [
            name for name in table.state.columns if name not in ("id", "version")
        ]
        return (
            content.drop(*state_cols)
            .join(state, join_condition)
            .drop(state["id"])
            .selectExpr(*output_cols)
        )

    def create_views(self) -> None:
        """Register each table as a temp view. Report views include their partition columns."""
        for name, ddl in self._head.schemas.items():
            read_folders(self.spark, ddl, self._paths(name)).createOrReplaceTempView(
                name
            )
        for table in filter(self.has, (ADS, PUBLISHED_ADS)):
            self.read(table).createOrReplaceTempView(table.name)
        for table in filter(self.has, MONTHLY_TABLES):
            self.scan(table).createOrReplaceTempView(table.name)

    def unused_folders(self) -> list[str]:
        """List table version folders not referenced by the latest commit or a restore point."""
        retained_commits = [
            self._head,
            *(self._commit(int(n)) for n in self.mark(RESTORE_POINTS, ())),
        ]
        paths = (
            path
            for commit in retained_commits
            for path in chain(*commit.folders.values())
        )
        in_use = {tuple(path.split("/")[:2]) for path in paths}
        return [
            f"{self.root}/{table}/{version}"
            for table in self._head.folders
            for version in self.files.names(f"{self.root}/{table}")
            if (table, version) not in in_use
        ]

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a marker: a metadata value that a job committed together with its tables."""
        return self._head.marks.get(name, default)

    def new_folder(self, name: str) -> str:
        """Return a unique path for the next version of a table or an export."""
        return (
            f"{self.root}/{name}/write={self._head.number + 1:06d}-{uuid.uuid4().hex}"
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Run the writes in a ``with`` block concurrently and commit them if all succeed."""
        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            txn = Transaction(self, pool)
            base = self._head
            yield txn
            commit = txn.applied_to(base)
        temp_path = f"{self._log}/{uuid.uuid4().hex}.draft"
        self.files.write_text(temp_path, json.dumps(asdict(commit), indent=1))
        self.files.rename(temp_path, f"{self._log}/{commit.number:010d}.json")
        self._head = commit

    @contextmanager
    def rewound(self, tables: Sequence[Table], commit_number: int) -> Iterator[None]:
        """Temporarily roll tables back to an earlier commit.

        Committing a transaction inside the block makes the rollback permanent.
        """
        head = self._head
        names = {table.name for table in tables}
        snapshot = self._commit(commit_number).folders
        folders = {
            name: paths for name, paths in head.folders.items() if name not in names
        }
        self._head = replace(
            head, folders=folders | {n: snapshot[n] for n in names & set(snapshot)}
        )
        try:
            yield
        finally:
            if self._head.number == head.number:
                self._head = head

    def _paths(self, name: str) -> list[str]:
        paths = self._head.folders.get(name, ())
        return [
            path if urlsplit(path).scheme else f"{self.root}/{path}" for path in paths
        ]

    def _latest_commit(self) -> Commit:
        commits = [
            name for name in self.files.names(self._log) if name.endswith(".json")
        ]
        return self._commit(int(commits[-1].removesuffix(".json")) if commits else 0)

    def _commit(self, number: int) -> Commit:
        if not number:
            return Commit()
        return Commit(
            **json.loads(self.files.read_text(f"{self._log}/{number:010d}.json"))
        )


class Transaction:
    """A job's pending writes, at most one per table. Each is submitted as soon as requested."""

    def __init__(self, warehouse: Warehouse, pool: Executor) -> None:
        self._warehouse = warehouse
        self._pool = pool
        self._writes: dict[str, Future[list[str]]] = {}
        self._schemas: dict[str, str] = {}
        self._marks: dict[str, Any] = {}

    def create(self, table: Table, folders: Sequence[str] = ()) -> None:
        """Create a table if it does not exist, registering any Parquet ``folders`` in place."""
        if not self._warehouse.has(table):
            external_paths = [
                Files(self._warehouse.spark, path).qualified(path) for path in folders
            ]
            self._start(table, lambda: external_paths)

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        """Replace all rows of a table."""
        self._start(table, lambda: self._write(table, rows))

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table."""
        self._start(
            table, lambda: self._warehouse.folders(table) + self._write(table, rows)
        )

    def rewrite(self, table: Table, affected: DataFrame, update: Transform) -> None:
        """Update rows by rewriting only the partitions that contain them.

        ``affected`` identifies the stored rows that may change, and needs only the columns that
        determine their partitions. ``update`` receives all rows in those partitions and returns
        the replacement rows.
        """

        def rewrite_partitions() -> list[str]:
            stale_folders = folders = self._warehouse.folders(table)
            if len(folders) > 1:
                stale_folders = find_affected_folders(
                    affected, table, self._home(table), folders
                )
            updated_df = update(
                read_folders(self._warehouse.spark, table.ddl, stale_folders)
            )
            return sorted(set(folders) - set(stale_folders)) + self._write(
                table, updated_df
            )

        self._start(table, rewrite_partitions)

    def set_mark(self, name: str, value: Any) -> None:
        """Set a JSON marker, such as a job's progress, to commit together with the tables."""
        self._marks[name] = value

    def read(self, table: Table) -> DataFrame:
        """Wait for the table's pending write, then scan it including the uncommitted changes."""
        folders = self._writes[table.name].result()
        return read_partitioned(
            self._warehouse.spark, table, self._home(table), folders
        )

    def applied_to(self, base: Commit) -> Commit:
        """Wait for all writes and return the commit that results from applying them to ``base``."""
        written_folders = {
            name: [
                path.removeprefix(f"{self._warehouse.root}/")
                for path in future.result()
            ]
            for name, future in self._writes.items()
        }
        schemas = base.schemas | self._schemas
        marks = base.marks | self._marks
        return Commit(base.number + 1, base.folders | written_folders, schemas, marks)

    def _start(self, table: Table, write_fn: Callable[[], list[str]]) -> None:
        if table.name in self._writes:
            raise ValueError(f"{table.name} is already written by this transaction")
        if table.state and self._warehouse.has(table.state):
            raise ValueError(
                f"{table.name} must be written as its content and its state"
            )
        self._schemas[table.name] = table.ddl
        write_in_job_group = inheritable_thread_target(self._warehouse.spark)(write_fn)
        self._writes[table.name] = self._pool.submit(write_in_job_group)

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        return write_partitioned(rows, table, self._warehouse.new_folder(table.name))

    def _home(self, table: Table) -> str:
        return f"{self._warehouse.root}/{table.name}"


def overwrite_table(warehouse: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    """Overwrite one table and return all its rows, read directly from the written files."""
    with warehouse.transaction() as txn:
        txn.overwrite(table, rows)
    return read_folders(warehouse.spark, table.ddl, warehouse.folders(table))


def append_table(warehouse: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    """Append rows to one table and return the committed table."""
    with warehouse.transaction() as txn:
        txn.append(table, rows)
    return warehouse.read(table)
