"""Test WARC round trips, file rollover, determinism and corruption. Pages and URLs are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from hustings.llm import warc
from hustings.llm.queries import archived_pages, read_table
from hustings.llm.warc import read_archives, write_archives
from hustings.llm.warc_records import build_compressed_record, parse_records
from hustings.sources.files import Files
from hustings.sources.scratch import Scratch
from tests.llm.corpus import generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2020, 2, 3, 4, 5, 6, tzinfo=UTC)


def many_pages(spark):
    rows = [
        (n, f"https://a.example/{n}", generate_text(n % 3 and n, 200))
        for n in range(-100, 300)
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def read_warc_files(directory: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in sorted(directory.glob("*.warc.gz"))
    }


def test_duplicate_payloads_become_revisit_records_referencing_max_page_id(
    spark, tmp_path
):
    edge_case_html = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    rows = [
        (1, "https://a.example/", edge_case_html),
        (7, "https://b.example/ä b\r\nWARC-Type: revisit", edge_case_html),
        (None, "", edge_case_html),
        (-5, None, None),
        (-4, None, ""),
        (2**63 - 1, "https://c.example/", generate_text(1, 200_000)),
    ]
    df = with_clashing_columns(
        spark.createDataFrame([*rows, rows[0], rows[1]], PAGES_SCHEMA)
    )
    df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = set()
    for (page_id, _, html), original_id in zip(rows, [7, None, 7, -4, None, None]):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "response" if original_id is None else "revisit"
        expected.add((page_id, len(payload), digest, record_type, original_id))
    actual = archived_pages(spark, str(tmp_path)).collect()
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected


def test_query_matches_reference_with_duplicate_pages(spark, corpus_dir, tmp_path):
    sample = read_table(spark, corpus_dir, "pages")
    duplicates = sample.selectExpr(
        "explode(array(-1 - page_id, 2 * page_id + 9999))", "url", "html"
    )
    sample.union(duplicates.sample(0.3, seed=1)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    pages = sorted(read_table(spark, str(tmp_path), "pages").collect())
    max_id_by_html = {page.html or "": page.page_id for page in pages}
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        max_id = max_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record = ("response", None) if max_id == page_id else ("revisit", max_id)
        expected.append((page_id, len(payload), digest, *record))
    assert (
        sorted(map(tuple, archived_pages(spark, str(tmp_path)).collect())) == expected
    )


def test_write_task_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    def count_ranges(num_pages: int) -> int:
        pages = spark.range(num_pages).selectExpr(
            "id AS page_id", "'' AS url", "lpad(id, 500) AS html"
        )
        manifest = write_archives(
            pages, str(tmp_path / str(num_pages)), CAPTURED_AT, range_bytes=200_000
        )
        return len({row.file.split("-")[1] for row in manifest.collect()})

    monkeypatch.setattr(warc, "MIN_RANGES", 1)
    assert [count_ranges(2_000), count_ranges(8_000)] == pytest.approx([10, 40], abs=2)


def test_files_are_sorted_size_limited_and_deterministic(
    spark, tmp_path, without_broadcasts
):
    pages = many_pages(spark)
    first_dir = tmp_path / "first run"
    second_dir = tmp_path / "second"
    manifest = write_archives(
        pages, str(first_dir), CAPTURED_AT, file_bytes=6_000
    ).collect()
    write_archives(pages.repartition(3), str(second_dir), CAPTURED_AT, file_bytes=6_000)
    files = read_warc_files(first_dir)
    assert files == read_warc_files(second_dir)
    assert {row.file: (row.bytes, row.sha256) for row in manifest} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert 5_000 < max(map(len, files.values())) <= 6_000
    decompressed = gzip.decompress(b"".join(files.values()))
    assert list(map(int, re.findall(rb"Page-ID: (\S+)", decompressed))) == list(
        range(-100, 300)
    )
    assert b"WARC-Date: 2020-02-03T04:05:06Z\r\n" in decompressed
    responses = read_archives(spark, str(first_dir)).filter("record_type = 'response'")
    restored = responses.selectExpr("page_id", "url", "string(payload)")
    assert restored.exceptAll(pages).isEmpty()
    assert restored.count() == pages.select("html").distinct().count()


def test_common_payload_is_shuffled_once_without_changing_output(
    spark, tmp_path, monkeypatch
):
    def write_and_count_payloads(name: str) -> tuple[int, dict[str, bytes]]:
        write_archives(pages, str(tmp_path / name), CAPTURED_AT)
        with Scratch(spark, "payloads") as scratch:
            records = warc._build_sorted_records(pages, 0, warc.RANGE_BYTES, scratch)
            return records.filter("payload IS NOT NULL").count(), read_warc_files(
                tmp_path / name
            )

    pages = Scratch(spark, "pages").keep(many_pages(spark))
    shuffled_count, files = write_and_count_payloads("spared")
    assert shuffled_count == pages.select("html").distinct().count()
    monkeypatch.setattr(warc, "COMMON_PAYLOADS", 1)
    assert write_and_count_payloads("shuffled") == (400, files)


def test_files_are_distributed_evenly_across_read_tasks(spark, tmp_path):
    file_count = write_archives(many_pages(spark), str(tmp_path), CAPTURED_AT).count()
    partition_ids = (
        read_archives(spark, str(tmp_path))
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids.count() == file_count > 4


def test_interrupted_write_is_not_committed_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "rename", raise_interrupted)
        write_archives(many_pages(spark), str(tmp_path), CAPTURED_AT)
    assert read_warc_files(tmp_path) and not (tmp_path / "manifest").exists()
    write_archives(
        many_pages(spark).filter("page_id < 0"), str(tmp_path), CAPTURED_AT, 10**6
    )
    assert dict(
        read_archives(spark, str(tmp_path)).groupBy("record_type").count().collect()
    ) == {"response": 100}
    with pytest.raises(FileExistsError):
        write_archives(many_pages(spark), str(tmp_path), CAPTURED_AT)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archives(
        many_pages(spark).limit(0), str(tmp_path), CAPTURED_AT
    ).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()


def test_detects_corrupt_records_and_files(spark, tmp_path):
    # The record and the file are corrupted on purpose.
    record = gzip.decompress(
        build_compressed_record({"WARC-Type": "response"}, b"content")
    )
    with pytest.raises(ValueError, match="damaged"):
        list(parse_records(io.BytesIO(record.replace(b"content", b"contenT"))))
    write_archives(many_pages(spark).filter("page_id = 1"), str(tmp_path), CAPTURED_AT)
    next(tmp_path.glob("*.warc.gz")).write_bytes(b"")
    with pytest.raises(PythonException, match="manifest lists 1"):
        read_archives(spark, str(tmp_path)).collect()
