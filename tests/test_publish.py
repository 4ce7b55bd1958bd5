"""Tests for publishing and CSV transfer. Malformed records are synthetic."""

from __future__ import annotations

import itertools
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from hustings import schemas
from hustings.config import ReportRules
from hustings.jobs import publish
from hustings.jobs.ingest import ingest_batch
from hustings.operators.quality import DataQualityError
from hustings.sources.ad_state import drop_old_versions
from tests.rows import (
    ad,
    day,
    entry,
    make_df,
    label,
    page,
    poll,
    rate,
    ingest_pages,
    overwrite_tables,
    collect_sorted,
    unreadable,
)

RULES = ReportRules(as_of=day("09-10"))


def region(
    ad_id: int, position: int, name: str, batch_id: int, uploaded: bool = False
) -> dict:
    values = (ad_id, position, name, 0.5, batch_id, uploaded)
    return dict(zip(schemas.AD_REGIONS.columns, values))


def stop(*_):
    raise InterruptedError


def test_retry_after_interrupted_publish_does_not_lose_or_duplicate_ads(
    warehouse, monkeypatch
):
    stored = [
        ad(1, stop="09-03", batch_id=40, page_name="tie", uploaded=False),
        ad(2, batch_id=3, page_name="outdated", uploaded=False),
        ad(3, batch_id=40, page_name="not waiting"),
    ]
    published = [
        ad(1, batch_id=40),
        ad(2, batch_id=4),
        ad(4),
        ad(4),
        ad(4, batch_id=70),
    ]
    overwrite_tables(
        warehouse,
        {
            schemas.ADS: stored,
            schemas.PUBLISHED_ADS: published,
            schemas.FUNDER_AFFILIATIONS: [label(None, "snp"), label("A", "green")],
            schemas.EXCHANGE_RATES: [rate("USD", "09-02", 1.25)],
        },
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publish, "mark_published", stop)
        publish.publish_batch(warehouse, RULES)
    assert warehouse.read(schemas.ADS).filter("NOT uploaded").count() == 2

    result = collect_sorted(
        publish.publish_batch(warehouse, RULES), "id", "batch_id", "page_name"
    )
    assert result == [(1, 40, "tie"), (2, 4, None), (4, 70, None)]
    assert collect_sorted(warehouse.read(schemas.ADS), "uploaded") == [(True,)] * 3
    assert collect_sorted(warehouse.read(schemas.CALENDAR)) == [
        (day("09-01"),),
        (day("09-02"),),
    ]
    assert collect_sorted(warehouse.read(schemas.PUBLISHED_AFFILIATIONS)) == [
        ("A", "green", None)
    ]
    assert warehouse.read(schemas.PUBLISHED_RATES).count() == 1


def test_text_is_written_only_for_ads_whose_content_changed(spark, warehouse):
    def ingest_and_publish(batch_id: int, entries: list[dict]) -> None:
        pages = make_df(spark, schemas.ARCHIVE_PAGES, [page(batch_id, 0, entries)])
        ingest_batch(
            warehouse, pages, make_df(spark, schemas.POLL_BATCHES, [poll(batch_id)])
        )
        publish.publish_batch(warehouse, RULES)

    tables = (schemas.ADS, schemas.PUBLISHED_ADS)
    overwrite_tables(
        warehouse,
        {schemas.ADS: [ad(n, creative_body="Old", uploaded=False) for n in (1, 2)]},
    )
    publish.publish_batch(warehouse, RULES)
    initial_dirs = {table: set(warehouse.folders(table)) for table in tables}
    ingest_and_publish(2, [entry(1, ad_creative_body="Old")])
    assert [warehouse.read(table.content).count() for table in tables] == [2, 2]
    ingest_and_publish(3, [entry(1, ad_creative_body="New")])
    expected = [(1, "New", True, 3), (2, "Old", False, 2)]
    for table in tables:
        assert initial_dirs[table] <= set(warehouse.folders(table))
        assert warehouse.read(table.content).count() == 3
        drop_old_versions(warehouse, table)
        assert warehouse.read(table.content).count() == 2
        assert (
            collect_sorted(
                warehouse.read(table), "id", "creative_body", "active", "batch_id"
            )
            == expected
        )
    with pytest.raises(ValueError, match="content and its state"):
        overwrite_tables(warehouse, {schemas.ADS: []})


def test_publish_fails_on_null_in_required_column(warehouse):
    overwrite_tables(
        warehouse, {schemas.ADS: [ad(1, capture_date_time=None, uploaded=False)]}
    )
    with pytest.raises(DataQualityError, match="capture_date_time"):
        publish.publish_batch(warehouse, RULES)
    assert not warehouse.has(schemas.PUBLISHED_ADS)


def test_new_audience_list_replaces_published_list_exactly_once(warehouse, monkeypatch):
    old = [
        region(1, 0, "Wales", 1),
        region(1, 1, "England", 1),
        region(2, 0, "Wales", 1, True),
    ]
    new = [region(1, 0, "Scotland", 50), old[2]]
    overwrite_tables(
        warehouse, {schemas.AD_REGIONS: new, schemas.PUBLISHED_REGIONS: old}
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publish, "mark_published", stop)
        publish.publish_details(warehouse, ["region"])

    assert collect_sorted(publish.publish_details(warehouse, ["region"]), "label") == [
        ("Scotland",)
    ]
    assert publish.publish_details(warehouse, ["region"]).isEmpty()
    published = collect_sorted(
        warehouse.read(schemas.PUBLISHED_REGIONS), "ad_id", "region"
    )
    assert published == [(1, "Scotland"), (2, "Wales")]
    assert not warehouse.has(schemas.PUBLISHED_KEYWORDS)


def test_publish_deletes_emptied_lists_and_retains_lists_of_unknown_ads(warehouse):
    published = [region(1, 0, "Wales", 1), region(2, 0, "Wales", 1)]
    overwrite_tables(
        warehouse,
        {schemas.ADS: [ad(1, batch_id=2)], schemas.PUBLISHED_REGIONS: published},
    )
    publish.publish_details(warehouse, ["region"])
    assert collect_sorted(warehouse.read(schemas.PUBLISHED_REGIONS), "ad_id") == [(2,)]


def test_published_lists_are_read_only_after_an_ad_changes(warehouse):
    in_wales = {"region_distribution": [{"region": "Wales", "percentage": 0.5}]}
    regions = [region(1, 0, "Wales", 1), region(2, 0, "Wales", 40)]
    overwrite_tables(
        warehouse, {schemas.ADS: [ad(1), ad(2), ad(3)], schemas.AD_REGIONS: regions}
    )
    publish.publish_details(warehouse, ["region"])
    ingest_pages(warehouse, [page(41, 0, [entry(1, **in_wales), entry(3)])], [poll(41)])
    with unreadable(warehouse.folders(schemas.PUBLISHED_REGIONS)):
        publish.publish_details(warehouse, ["region"])
    ingest_pages(warehouse, [page(42, 0, [entry(1)])], [poll(42)])
    publish.publish_details(warehouse, ["keyword"])
    publish.publish_details(warehouse, ["region"])
    assert collect_sorted(warehouse.read(schemas.PUBLISHED_REGIONS), "ad_id") == [(2,)]


def test_csv_round_trip_preserves_special_characters_and_limits_rows_per_file(
    spark, warehouse
):
    chars = ['"', ",", "\\", "\n", "\r", " ", "\t", "\0", "#", "\ufeff", "\u2028", "👉"]
    texts = [
        "".join(seq)
        for size in (1, 2, 3)
        for seq in itertools.product(chars, repeat=size)
    ]
    texts += ["None", "null", "id", "\\N", "é" * 200_000]
    ads = [
        ad(
            2**63 - 1 - index,
            creative_body=text,
            page_name=text,
            creation_time=datetime(2019, 3, 31, 1, 30, 0, index),
            active=[True, False, None][index % 3],
            uploaded=False,
        )
        for index, text in enumerate(texts)
    ]
    source_df = make_df(spark, schemas.ADS, ads)
    loaded_df = publish.transfer_ads(
        source_df.coalesce(1), warehouse, rows_per_file=500
    )
    assert collect_sorted(loaded_df) == collect_sorted(source_df.drop("uploaded"))
    assert len(list(Path(warehouse.root).rglob("*.csv"))) == 4


def test_previous_export_is_not_reloaded(spark, warehouse):
    initial_df = make_df(
        spark, schemas.ADS, [ad(1, page_name="", uploaded=False), ad(2)]
    )
    assert collect_sorted(
        publish.transfer_ads(initial_df, warehouse), "id", "page_name"
    ) == [(1, None)]
    assert publish.transfer_ads(
        make_df(spark, schemas.ADS, [ad(1)]), warehouse
    ).isEmpty()


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("id,copies\n1,many\n", Py4JJavaError),
        ("id,copies\n1\n", Py4JJavaError),
        ("copies,id\n1,2\n", Py4JJavaError),
        ("id,copies\n,2\n", DataQualityError),
    ],
)
def test_invalid_csv_fails_load_without_writing_table(warehouse, tmp_path, text, error):
    table = schemas.Table(
        "loaded", {"id": "bigint", "copies": "bigint"}, required=("id",)
    )
    (tmp_path / "part.csv").write_text(text)
    with pytest.raises(error):
        publish.load_csv(warehouse, table, str(tmp_path / "part.csv"))
    assert not warehouse.has(table)
