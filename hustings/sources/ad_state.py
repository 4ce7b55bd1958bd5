"""Ad storage split into a narrow state table and a versioned content table.

Every poll updates the status of each active ad and every upload sets its flag, but ad content
rarely changes. These flags are therefore kept in a state table with one row per ad, which is cheap
to rewrite. Content is append-only: each change adds a ``version`` that the state table references.
A table initially stores its flags inline; the first update creates its state table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.schemas import Table
from hustings.sources.parquet_folders import read_folders
from hustings.sources.warehouse import Transaction, Transform, Warehouse


def read_state(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read only the ad state columns, falling back to the base table if no state table exists."""
    source_table = table.state if warehouse.has(table.state) else table
    return read_folders(
        warehouse.spark, table.state.ddl, warehouse.folders(source_table)
    )


def update_state(
    warehouse: Warehouse,
    transaction: Transaction,
    table: Table,
    affected: DataFrame,
    transform: Transform,
) -> None:
    """Update the state table with :meth:`Transaction.rewrite`, or create it on the first update."""
    if warehouse.has(table.state):
        transaction.rewrite(table.state, affected, transform)
    else:
        transaction.overwrite(table.state, transform(read_state(warehouse, table)))


def with_next_version(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add a ``version`` column set to the next commit number, which no stored row uses."""
    return df.withColumn("version", F.lit(warehouse.commit_number + 1).cast("bigint"))


def drop_old_versions(warehouse: Warehouse, table: Table) -> None:
    """Rewrite the content table, keeping only the versions referenced by the state table."""
    if not warehouse.has(table.state):
        return
    content = warehouse.read(table.content)
    state = warehouse.read(table.state)
    if "displaced" in table.state.columns:
        versions_expr = (
            "IF(displaced IS NULL, array(version), array(version, displaced.version))"
        )
        state = state.selectExpr("id", f"explode({versions_expr}) AS version")
    join_condition = (content["id"] == state["id"]) & content["version"].eqNullSafe(
        state["version"]
    )
    with warehouse.transaction() as transaction:
        transaction.overwrite(
            table.content, content.join(state, join_condition, "left_semi")
        )
