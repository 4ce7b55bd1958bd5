"""Tests for the exchange rate and funder label dimensions. Malformed CSV lines are synthetic."""

from __future__ import annotations

import csv
import json
import re
from pathlib import Path
from random import Random

import pytest

from hustings import schemas
from hustings.functions.parsing import CSV_RECORD_PATTERN
from hustings.jobs import dimensions
from hustings.sources.csv_records import read_csv_records
from tests.rows import (
    NOW,
    ad,
    utc_time,
    day,
    make_df,
    label,
    rate,
    settings,
    overwrite_tables,
    collect_sorted,
)


def test_worklist_exports_as_single_sorted_csv_and_round_trips(spark, warehouse):
    names = [
        ' "Ash", North ',
        "Two\nlines",
        "Back\\slash\\",
        *(f"Funder {n}" for n in range(40)),
    ]
    ads = [
        ad(n, funding_entity=name, spend_upper=n * 7 % 43)
        for n, name in enumerate(names)
    ]
    labels = [label(names[0], "green", "remain")] * 2
    overwrite_tables(warehouse, {schemas.FUNDER_AFFILIATIONS: labels})
    dimensions.export_worklist(warehouse)
    overwrite_tables(warehouse, {schemas.ADS: [*ads, ad(99)]})
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        worklist = collect_sorted(dimensions.export_worklist(warehouse))

    expected = [
        (None, None),
        *sorted((row["spend_upper"], row["funding_entity"]) for row in ads),
    ]
    assert [row[:3] for row in worklist] == [
        (n, *row) for n, row in enumerate(expected, start=1)
    ]
    path = Path(dimensions.worklist_path(warehouse))
    assert list(Path(warehouse.root).rglob("*worklist*")) == [path]
    with path.open(newline="") as file:
        header, *records = csv.reader(file)
    assert header == [
        "spend",
        "funding_entity",
        "affiliation_party",
        "affiliation_brexit",
    ]
    assert [record[1] for record in records] == [name or "" for _, name in expected]

    imported_df = dimensions.import_labels(
        warehouse, read_csv_records(spark, str(path)), NOW
    )
    lines = collect_sorted(imported_df, "line_no", *schemas.LABELLED_FUNDER)
    assert [line[1:] for line in lines] == [row[2:] for row in worklist]


def test_invalid_lines_are_quarantined_without_affecting_valid_lines(
    spark, warehouse, tmp_path
):
    lines = [
        '\ufeff"spend",name,party,stance',
        '1,Stray " quote,green,',
        "2,Kept,,leave,a note",
        "3,Short",
        "4,Capital,Labour,",
        "5,Padded,, leave",
    ]
    (tmp_path / "sheet.csv").write_bytes("\r\n".join(lines).encode())
    records_df = read_csv_records(spark, str(tmp_path / "sheet.csv"))
    imported_df = dimensions.import_labels(warehouse, records_df, NOW)
    assert collect_sorted(imported_df) == [
        ("Kept", None, "leave", NOW.replace(tzinfo=None), 3)
    ]
    reasons = collect_sorted(
        warehouse.read(schemas.QUARANTINED_LABELS), "line_no", "reason"
    )
    expected = {
        2: "broken_quoting",
        4: "too_few_fields",
        5: "bad_party",
        6: "bad_stance",
    }
    assert dict(reasons) == expected


@pytest.mark.parametrize(
    "line_ends", [["\n", "\r\n"], ["\r"] * 6 + ["\n"], ["\n", "\n", "\r"]]
)
def test_partitioned_csv_read_matches_sequential_read(spark, tmp_path, line_ends):
    rng = Random(1)
    noise = "".join(rng.choices('"",,a$$', k=6_000))
    multi_block_text = f'$a"b$"{"a,$" * 1_500}"$"{"a,$" * 1_500}a"b$'
    text = re.sub(
        r"\$", lambda _: rng.choice(line_ends), noise + multi_block_text + noise
    )
    text = f"a{text}a{line_ends[0]}"
    (tmp_path / "sheet.csv").write_bytes(text.encode())
    records = re.finditer(rf"({CSV_RECORD_PATTERN}|[^\r\n]*+)(?:\r\n|\r|\n)", text)
    expected = [
        (len(text[: record.start()].splitlines()) + 1, record[1]) for record in records
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert (
            collect_sorted(read_csv_records(spark, str(tmp_path / "sheet.csv")))
            == expected
        )


def test_refresh_rates_idempotently_keeps_latest_valid_quote_in_requested_range(
    spark, warehouse
):
    def make_response(fetch_id: int, hour: int, quotes: dict) -> dict:
        rates = {
            f"2019-{month_day}": {"USD": quote} for month_day, quote in quotes.items()
        }
        body = json.dumps({"rates": rates})
        return {
            "fetch_id": fetch_id,
            "fetched_at": utc_time("09-10", hour),
            "body": body,
        }

    existing_rates = [rate("USD", "09-04", 1.0), rate("USD", "09-05", 1.0)]
    overwrite_tables(warehouse, {schemas.EXCHANGE_RATES: existing_rates})
    responses = [
        make_response(9, 8, {"09-04": 5, "09-05": 1.1, "09-10": 1.2, "09-11": 5}),
        make_response(2, 9, {"09-05": "1.3", "09-10": 0}),
    ]
    for batch in (responses, responses, responses[:1]):
        rates_df = dimensions.refresh_rates(
            warehouse, make_df(spark, schemas.RATE_RESPONSES, batch)
        )
        assert collect_sorted(rates_df.drop("currency", "fetched_at")) == [
            (day("09-04"), 1.0, None),
            (day("09-05"), 1.3, 2),
            (day("09-10"), 1.2, 9),
        ]
