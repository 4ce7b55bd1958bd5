"""End-to-end tests of the pipeline cycle and CLI on edge-case tables."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hustings import cli, schemas
from hustings.jobs import cycle, validation
from hustings.models.affiliation import FUNDER_PARTIES
from hustings.operators.quality import DataQualityError
from hustings.plans.statements import statement
from hustings.sources.tables import TableFolder
from hustings.sources.warehouse import Warehouse
from tests.rows import (
    ad,
    day,
    write_to_inbox,
    entry,
    page,
    poll,
    collect_sorted,
    write_tables,
)


def run_cli(*args: object) -> int:
    return cli.main(["--as-of", "2019-12-12", *map(str, args)])


def test_cycle_accepts_flat_files_and_options_and_handles_extreme_bounds(
    spark, tmp_path
):
    def make_active_entry(ad_id: int, funder: str, spend: int) -> dict:
        fields = {
            "funding_entity": funder,
            "spend": {"upper_bound": spend},
            "currency": "USD",
        }
        return entry(ad_id, ad_delivery_start_time="2019-12-11T10:00:00+0000", **fields)

    irish_entries = [
        make_active_entry(1, "Rich", 2**63 - 1),
        make_active_entry(2, "Rich", 2**63 - 1),
        make_active_entry(3, "A, B", 40),
    ]
    pages = [
        page(1, 0, irish_entries, country="IE"),
        page(1, 1, [make_active_entry(4, "Elsewhere", 99)]),
    ]
    tables = {schemas.ARCHIVE_PAGES: pages, schemas.POLL_BATCHES: [poll(1)]}
    landing_dir = write_tables(tmp_path / "landed", tables)
    root = tmp_path / "warehouse"
    (tmp_path / "labels.csv").write_text('spend,name,party,stance\n1,"A, B",green,\n')
    body = json.dumps({"rates": {"2019-12-11": {"USD": 4}, "2019-12-12": {"USD": 2}}})
    response = {"fetch_id": 1, "fetched_at": "2019-12-12T08:00:00Z", "body": body}
    (tmp_path / "rates.json").write_text(json.dumps(response))
    rule_args = (
        "--cutoff",
        "2019-12-11",
        "--funder-threshold",
        39,
        "--creative-threshold",
        10,
    )
    file_args = (
        "--labels",
        tmp_path / "labels.csv",
        "--rates",
        tmp_path / "rates.json",
    )
    assert (
        run_cli(*rule_args, "cycle", root, landing_dir, "--country", "IE", *file_args)
        == 0
    )
    warehouse = Warehouse(spark, str(root))
    columns = ("delivery_day", "funding_entity", "affiliation_party", "spend_gbp_mid")
    assert collect_sorted(warehouse.read(schemas.DAILY_TOTALS), *columns) == [
        (day("12-12"), "A, B", "green", 10),
        (day("12-12"), "Rich", None, 2.0**62),
    ]
    assert collect_sorted(warehouse.read(schemas.TOP_CREATIVES), "funding_entity") == [
        ("Rich",)
    ]
    assert f"{2**63 - 1},Rich," in (root / "funder_worklist.csv").read_text()


def test_jobs_run_individually_on_empty_warehouse(spark, awkward_dir, tmp_path, capsys):
    assert run_cli("bootstrap", tmp_path, awkward_dir) == 0
    assert run_cli("ingest", tmp_path, awkward_dir, "--guard-incomplete") == 0
    assert run_cli("refresh-rates", tmp_path, awkward_dir) == 0
    assert run_cli("export-worklist", tmp_path) == 0
    worklist = Path(capsys.readouterr().out.strip()).read_text()
    (tmp_path / "edited.csv").write_text(
        worklist.replace(",Oak Trust,,", ",Oak Trust,plaid,")
    )
    assert run_cli("import-labels", tmp_path, tmp_path / "edited.csv") == 0
    assert (
        run_cli("publish-store", tmp_path, "--details", "keyword", "demographic") == 0
    )
    assert (
        run_cli("load-downloads", tmp_path, awkward_dir)
        == run_cli("show-polls", tmp_path)
        == 0
    )
    for command in ("compact", "update-facts", "refresh-breakdowns", "suggest-labels"):
        assert run_cli(command, tmp_path) == 0
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        not warehouse.read(schemas.DAILY_FACTS)
        .filter("affiliation_party = 'plaid'")
        .isEmpty()
    )
    for table in (
        schemas.PUBLISHED_KEYWORDS,
        schemas.DEMOGRAPHIC_FACTS,
        FUNDER_PARTIES,
    ):
        assert not warehouse.read(table).isEmpty()
    assert run_cli("validate", tmp_path) == 1


def test_stream_and_transfer_commands_write_output_tables(spark, tmp_path, capsys):
    active_entry = entry(7, ad_delivery_start_time="2019-12-01T10:00:00+0000")
    pages = [page(1, 0, [active_entry])]
    polls = [poll(1)]
    root = tmp_path / "warehouse"
    landing_dir = write_tables(tmp_path / "landed", {schemas.ARCHIVE_PAGES: pages})
    run_cli(
        "stream-responses",
        root,
        write_to_inbox(tmp_path / "pages", schemas.ARCHIVE_PAGES, pages),
    )
    run_cli(
        "stream-polls",
        root,
        write_to_inbox(tmp_path / "polls", schemas.POLL_BATCHES, polls),
        landing_dir,
    )
    run_cli(
        "stream-uploads",
        root,
        write_to_inbox(tmp_path / "uploads", schemas.PUBLISHED_ADS, [ad(7)]),
    )
    for _ in range(2):
        run_cli("transfer", root, root)
    Warehouse(spark, str(root)).create_views()
    for name in (
        "change_feed",
        "new_ad_alerts",
        "ads",
        "published_ads",
        "transferred_ads",
    ):
        assert collect_sorted(spark.table(name), "id") == [(7,)]
    run_cli("unused-folders", root)
    unused = sorted(
        Path(folder).parent.name for folder in capsys.readouterr().out.split()
    )
    empty_tables = ["ad_demographics", "ad_regions", "top_creatives"]
    assert unused == [*empty_tables, "transferred_ads"]


def test_validation_reports_each_rule(spark, warehouse, tmp_path):
    ads = [ad(1, "09-02", "09-01"), ad(2, batch_id=None)]
    tables = TableFolder(spark, write_tables(tmp_path / "tables", {schemas.ADS: ads}))
    validation.validate_store(warehouse, tables)
    rule_results = warehouse.mark(validation.RULES_PASSED)
    failed_rules = [rule for rule, passed in rule_results.items() if not passed]
    assert failed_rules == ["ads_complete", "stop_before_start"]


def test_validation_raises_on_schema_mismatch(spark, warehouse, tmp_path):
    folder = write_tables(tmp_path / "tables", {})
    pq.write_table(pa.table({"id": ["1"]}), f"{folder}/ads.parquet")
    with pytest.raises(DataQualityError, match="ads.id is string, expected bigint"):
        validation.validate_store(warehouse, TableFolder(spark, folder))
