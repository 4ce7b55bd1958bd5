"""Tests for joining per-row decisions to materialized rows without shuffling those rows."""

from __future__ import annotations

from hustings.llm.pinned import MaterializedRows
from hustings.sources.scratch import Scratch
from tests.llm.corpus import physical_plan


def test_join_shuffles_only_decisions(spark, without_broadcasts):
    with Scratch(spark, "test") as scratch:
        materialized = MaterializedRows(
            spark.range(0, 1000, 1, 7).selectExpr("id", "string(id) AS text"), scratch
        )
        decisions_df = scratch.keep(
            materialized.rows.filter("id % 3 = 0").selectExpr("key", "-id AS answer")
        )
        joined_df = materialized.join(decisions_df, "text").select("answer", "text")
        above_exchange, below_exchange = physical_plan(joined_df).split("Exchange")
        assert "struct<text:string" in above_exchange and "text#" not in below_exchange
        assert dict(joined_df.collect()) == {-n: str(n) for n in range(0, 1000, 3)}
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
