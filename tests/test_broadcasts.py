"""Test that tables that scale with ad volume are not broadcast. Ads and responses are synthetic."""

from __future__ import annotations

import pytest

from hustings import schemas
from hustings.config import ReportRules, Scope
from hustings.jobs import cycle, publish
from hustings.sources import warehouse as storage
from hustings.sources.tables import TableFolder
from tests.comparison import physical_plan
from tests.rows import (
    NOW,
    ad,
    day,
    entry,
    page,
    poll,
    ingest_pages,
    settings,
    overwrite_tables,
    collect_sorted,
    write_tables,
)

RULES = ReportRules(as_of=day("12-12"))
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
KEYWORD_COUNT = 600_000


@pytest.fixture
def write_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the latest write to each table."""
    plans = {}
    original_write = storage.write_partitioned

    def capture_plan_and_write(df, table, directory):
        plans[table.name] = physical_plan(df)
        return original_write(df, table, directory)

    monkeypatch.setattr(storage, "write_partitioned", capture_plan_and_write)
    return plans


def store_many_keywords(warehouse: storage.Warehouse) -> None:
    """Write a keywords table of about 5 MB on disk, which Spark would broadcast by default."""
    columns = (
        "xxhash64(id) AS ad_id",
        "'vote' AS keyword",
        "1 AS batch_id",
        "true AS uploaded",
    )
    keywords = warehouse.spark.range(KEYWORD_COUNT).selectExpr(*columns)
    storage.overwrite_table(warehouse, schemas.AD_KEYWORDS, keywords)


def test_group_by_ad_reuses_state_join_shuffle(warehouse):
    overwrite_tables(
        warehouse, {schemas.ADS: [ad(1, page_name="old"), ad(2, page_name="kept")]}
    )
    ingest_pages(warehouse, [page(2, 0, [entry(1, page_name="new")])], [poll(2)])
    ads = warehouse.read(schemas.ADS)
    plan = physical_plan(ads.groupBy("id").count())
    assert "Broadcast" not in plan
    assert plan.count(") Exchange\n") == 2
    assert collect_sorted(ads, "id", "page_name") == [(1, "new"), (2, "kept")]


def test_cycle_shuffles_table_with_many_rows_but_small_file_size(
    spark, warehouse, tmp_path, write_plans
):
    store_many_keywords(warehouse)
    tables = {
        schemas.ARCHIVE_PAGES: [page(2, 0, [entry(1)])],
        schemas.POLL_BATCHES: [poll(2)],
    }
    source = TableFolder(spark, write_tables(tmp_path / "landed", tables))
    original_threshold = spark.conf.get(BROADCAST_THRESHOLD_KEY, None)
    cycle.run_cycle(warehouse, source, RULES, NOW)
    assert "Broadcast" not in write_plans[schemas.AD_KEYWORDS.name]
    assert warehouse.read(schemas.AD_KEYWORDS).count() == KEYWORD_COUNT + 1
    assert spark.conf.get(BROADCAST_THRESHOLD_KEY, None) == original_threshold


@pytest.mark.parametrize(
    ("given", "held"), [("1GB", "2097152"), ("256k", "256k"), ("-1", "-1")]
)
def test_cycle_caps_broadcast_threshold_and_restores_it_on_failure(
    spark, warehouse, empty_dir, monkeypatch, given, held
):
    def raise_with_threshold(*_):
        raise InterruptedError(spark.conf.get(BROADCAST_THRESHOLD_KEY))

    monkeypatch.setattr(cycle, "ingest_batch", raise_with_threshold)
    with settings(spark, {BROADCAST_THRESHOLD_KEY: given}):
        with pytest.raises(InterruptedError, match=f"^{held}$"):
            cycle.run_cycle(warehouse, TableFolder(spark, empty_dir), RULES, NOW)
        assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == given


def test_scoped_cycle_broadcasts_polls_but_not_large_table(
    spark, warehouse, tmp_path, write_plans
):
    store_many_keywords(warehouse)
    pages = [page(2, 0, [entry(1)]), page(2, 1, [entry(2)], country="IE")]
    tables = {schemas.ARCHIVE_PAGES: pages, schemas.POLL_BATCHES: [poll(2)]}
    source = TableFolder(spark, write_tables(tmp_path / "landed", tables))
    cycle.run_cycle(warehouse, source, RULES, NOW, Scope())
    assert "BroadcastHashJoin LeftOuter" in write_plans[schemas.AD_KEYWORDS.name]
    assert "SortMergeJoin LeftAnti" in write_plans[schemas.AD_KEYWORDS.name]
    assert "Broadcast" not in write_plans[schemas.DELIVERY_WINDOWS.name]
    assert collect_sorted(warehouse.read(schemas.PUBLISHED_ADS), "id") == [(1,)]


def test_published_summary_does_not_broadcast_ad_state(warehouse):
    overwrite_tables(
        warehouse, {schemas.ADS: [ad(1, funding_entity="A", uploaded=False)]}
    )
    publish.publish_batch(warehouse, RULES)
    summary = publish.published_summary(warehouse)
    assert "BroadcastHashJoin Inner" not in physical_plan(summary)
    assert collect_sorted(summary, "id", "funding_entity", "fact_days") == [(1, "A", 0)]
