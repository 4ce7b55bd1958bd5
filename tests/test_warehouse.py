"""Tests that warehouse commits are atomic and rewrite only the affected partitions."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from hustings.schemas import PartitionColumn, Table
from hustings.sources.scratch import Scratch, get_checkpoint_dir
from hustings.sources.tables import TableFolder
from hustings.sources.warehouse import Warehouse, append_table, overwrite_table
from tests.rows import collect_sorted, unreadable

NUMBERS = Table("numbers", {"id": "bigint"})
DECADES = Table(
    "decades",
    {"id": "bigint"},
    partitions=(PartitionColumn("decade", "int", "id div 10"),),
)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root)


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    assert warehouse.read(NUMBERS).dtypes == [("id", "bigint")]
    assert warehouse.read(NUMBERS).isEmpty()


def test_table_can_be_overwritten_by_query_that_reads_it(spark, warehouse):
    overwrite_table(warehouse, NUMBERS, spark.range(2))
    append_table(warehouse, NUMBERS, spark.range(2, 3))
    overwrite_table(
        warehouse, NUMBERS, warehouse.read(NUMBERS).selectExpr("id * 2 AS id")
    )
    assert collect_sorted(TableFolder(spark, warehouse.root).read(NUMBERS)) == [
        (0,),
        (2,),
        (4,),
    ]


def test_failed_write_rolls_back_transaction(spark, warehouse):
    overwrite_table(warehouse, NUMBERS, spark.range(1))
    with pytest.raises(SparkRuntimeException), warehouse.transaction() as txn:
        txn.overwrite(NUMBERS, spark.range(5))
        txn.overwrite(DECADES, spark.range(1).select(F.raise_error("stop").alias("id")))
        txn.set_mark("done", True)
    reopened = reopen_warehouse(warehouse)
    assert collect_sorted(reopened.read(NUMBERS)) == [(0,)]
    assert not reopened.has(DECADES)
    assert reopened.mark("done") is None


def test_commit_from_stale_writer_is_rejected(spark, warehouse):
    stale_writer = reopen_warehouse(warehouse)
    overwrite_table(warehouse, NUMBERS, spark.range(1))
    with pytest.raises(FileExistsError):
        overwrite_table(stale_writer, NUMBERS, spark.range(9))
    assert reopen_warehouse(warehouse).read(NUMBERS).count() == 1


def test_rewrite_skips_unaffected_partitions(spark, warehouse):
    overwrite_table(warehouse, DECADES, spark.range(30))
    first_dir, second_dir, third_dir = warehouse.folders(DECADES)
    with unreadable([first_dir, third_dir]), warehouse.transaction() as txn:
        txn.rewrite(
            DECADES,
            affected=spark.range(15, 16),
            update=lambda df: df.filter("id != 15").union(spark.range(40, 41)),
        )
    assert {first_dir, third_dir} < set(warehouse.folders(DECADES))
    assert second_dir not in warehouse.folders(DECADES)
    assert [row[0] for row in collect_sorted(warehouse.read(DECADES))] == [
        *range(15),
        *range(16, 30),
        40,
    ]


def test_partition_pruning_works_with_appends_and_external_files(
    spark, warehouse, tmp_path
):
    spark.range(9, 11).write.parquet(str(tmp_path / "adopted"))
    with warehouse.transaction() as txn:
        txn.create(DECADES, [str(tmp_path / "adopted")])
    for start in (1, 2):
        append_table(warehouse, DECADES, spark.range(start, 30, 10))
    with unreadable(
        path for path in warehouse.folders(DECADES) if path.endswith(("=0", "=2"))
    ):
        assert collect_sorted(warehouse.scan(DECADES).filter("decade = 1")) == [
            (10, 1),
            (11, 1),
            (12, 1),
        ]


def test_warehouse_is_relocatable_and_lists_superseded_versions(
    spark, warehouse, tmp_path
):
    overwrite_table(warehouse, NUMBERS, spark.range(1))
    superseded_dirs = warehouse.folders(NUMBERS)
    overwrite_table(warehouse, NUMBERS, spark.range(2))
    overwrite_table(warehouse, DECADES, spark.range(20))
    assert warehouse.unused_folders() == superseded_dirs
    new_root = Path(warehouse.root).rename(tmp_path / "moved")
    assert Warehouse(spark, str(new_root)).read(NUMBERS).count() == 2


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_scratch = Scratch(spark, "other")
    materialized_df = other_scratch.keep(spark.range(3))
    with Scratch(spark, "test") as scratch:
        assert scratch.keep(spark.range(2)).count() == 2
    assert Path(scratch.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch.path).exists()
    assert materialized_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
