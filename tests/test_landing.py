"""Tests for loading flat files with different line endings and synthetic corruption."""

from __future__ import annotations

import json

import pytest

from hustings import cli, schemas
from hustings.jobs.landing import load_json_lines, load_label_file
from hustings.sources.csv_records import detect_line_end
from hustings.sources.label_sheet import read_affiliations
from hustings.sources.scratch import Scratch
from hustings.sources.warehouse import Warehouse
from tests.rows import (
    NOW,
    entry,
    make_df,
    label,
    page,
    overwrite_tables,
    collect_sorted,
)

HEADER = "spend,name,party,stance"


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_labels_parse_identically_for_all_line_endings(spark, tmp_path, line_end):
    names = [
        "Line\nfeed",
        "Both\r\nhalves",
        "Bare\rreturn",
        *(f"Funder {n}" for n in range(9)),
    ]
    path = tmp_path / "sheet.csv"
    path.write_bytes(
        line_end.join([HEADER, *(f'1,"{name}",snp,' for name in names)]).encode()
    )
    assert detect_line_end(spark, str(path)) == line_end[-1]
    with Scratch(spark, "test") as scratch:
        labels_df = read_affiliations(load_label_file(spark, str(path), scratch), NOW)
        actual = collect_sorted(labels_df, "line_no", "funding_entity")
    assert actual == list(zip([2, 4, 6, *range(8, 17)], names))


@pytest.mark.parametrize(
    ("content", "remaining"),
    [
        (b"", 1),
        (b'"spend,name,party,stance', 1),
        (b"spend;name;party;stance\n1;A;snp;\n", 1),
        (f"{HEADER}\n1,A,snp,\n".encode("utf-16"), 1),
        (f"{HEADER}\n1,A,snp,\n1,Café,snp,\n".encode("latin-1"), 1),
        (f"{HEADER}\n".encode(), 0),
    ],
)
def test_import_clears_labels_only_when_file_is_valid(
    spark, warehouse, tmp_path, content, remaining
):
    overwrite_tables(
        warehouse, {schemas.FUNDER_AFFILIATIONS: [label("Stored", "green")]}
    )
    (tmp_path / "sheet.csv").write_bytes(content)
    assert (
        cli.main(["import-labels", warehouse.root, str(tmp_path / "sheet.csv")])
        == remaining
    )
    labels_df = Warehouse(spark, warehouse.root).read(schemas.FUNDER_AFFILIATIONS)
    assert collect_sorted(labels_df, "funding_entity") == [("Stored",)] * remaining


def test_invalid_json_lines_are_quarantined_once_and_valid_lines_are_loaded(
    spark, warehouse, tmp_path
):
    def to_json_line(row: dict) -> str:
        return json.dumps(row, default=lambda timestamp: f"{timestamp.isoformat()}Z")

    pages = [page(1, number, [entry(number)]) for number in range(2)]
    first_line, second_line = map(to_json_line, pages)
    reason_by_line = {
        first_line[:-30]: "unreadable_line",
        first_line + second_line[:20]: "unreadable_line",
        "[1, 2]": "unreadable_line",
        to_json_line(pages[0] | {"batch_id": None}): "missing_value",
        to_json_line(pages[0] | {"captured_at": "soon"}): "missing_value",
    }
    path = tmp_path / "pages.json"
    path.write_text(
        "\n".join([first_line, *reason_by_line, " ", second_line, second_line[:-1]])
    )
    for _ in range(2):
        with Scratch(spark, "test") as scratch:
            valid_df = load_json_lines(
                warehouse, str(path), schemas.ARCHIVE_PAGES, scratch
            )
            assert collect_sorted(valid_df) == collect_sorted(
                make_df(spark, schemas.ARCHIVE_PAGES, pages)
            )
    reason_by_line[second_line[:-1]] = "unreadable_line"
    quarantined = collect_sorted(warehouse.read(schemas.QUARANTINED_LINES))
    assert quarantined == sorted(
        (f"file:{path}", *rejection) for rejection in reason_by_line.items()
    )
