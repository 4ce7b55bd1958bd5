"""Write web pages to sharded, byte-for-byte reproducible WARC files and read them back.

Tasks stream their files through PyArrow, so the folder must be on a file system that PyArrow
supports: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hustings.llm.placement import range_bounds, range_index
from hustings.llm.warc_records import (
    REVISIT_PROFILE,
    build_compressed_record,
    digest,
    format_header_fields,
    build_http_headers,
    parse_records,
    extract_payload,
    make_record_id,
    encode_target_uri,
)
from hustings.llm.words import limit_arrow_batch_size
from hustings.operators.relational import skew_safe_join, union_by_name
from hustings.sources.files import Files
from hustings.sources.scratch import Scratch, materialize

FILE_BYTES = 64 << 20
RANGE_BYTES = 256 << 20
MIN_RANGES = 24
# A payload is common if its revisits account for at least 1 / COMMON_PAYLOADS of the total bytes,
# so this is also an upper bound on the number of common payloads.
COMMON_PAYLOADS = 1 << 16
READ_BATCH_BYTES = 8 << 20
MANIFEST = "manifest"

_HEADER_BYTES = 500
_MANIFEST_COLUMNS = "file string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
_RECORD_COLUMNS = (
    "file string, record_id string, record_type string, page_id long, url string, "
    "refers_to_record string, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    becomes a response record and the others become revisit records that refer to it. Records are
    sorted by id and range-partitioned into about ``range_bytes`` per partition, or into
    ``MIN_RANGES`` partitions if that gives more. Each partition is written by one task to files of
    at most ``file_bytes``. Records are never split, so a single-record file can exceed that limit.
    Payloads are shuffled once, except for duplicates of common payloads, which are not shuffled.
    Partitions, record ids and file names depend only on the arguments.

    Each file is written under a temporary name and, once complete, renamed to include its digest.
    The manifest is committed last, also by rename, and only the files it lists belong to the
    archive. Failed tasks and interrupted jobs are therefore safe to retry. A completed archive is
    never overwritten.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and null ids
    sort first. Rows that match on all three columns are written once. Other columns are ignored,
    and empty input produces an archive with no WARC files.
    """
    spark = pages.sparkSession
    filesystem = Files(spark, folder)
    folder = filesystem.qualified(folder)
    if filesystem.exists(f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} holds a finished archive")
    filesystem.make_folder(folder)
    limit_arrow_batch_size(spark)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    manifest_schema = _ddl_to_arrow_schema(_MANIFEST_COLUMNS)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        unique_rows = (
            next(group) for _, group in itertools.groupby(rows, itemgetter("key"))
        )
        for range_id, range_rows in itertools.groupby(unique_rows, itemgetter("range")):
            records = (
                (row["page_id"], _build_page_record(row, date)) for row in range_rows
            )
            entries = _write_range(folder, range_id, records, date, file_bytes)
            yield pa.RecordBatch.from_pylist(list(entries), manifest_schema)

    staging_path = f"{folder}/_{MANIFEST}-{uuid.uuid4().hex}"
    with Scratch(spark, "payloads") as scratch:
        sorted_records = _build_sorted_records(
            pages, min_revisit_bytes, range_bytes, scratch
        )
        sorted_records.mapInArrow(write_partition, _MANIFEST_COLUMNS).write.json(
            staging_path
        )
    filesystem.rename(staging_path, f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive ``file`` with its page count, size, digest and page id range."""
    return spark.read.schema(_MANIFEST_COLUMNS).json(f"{folder}/{MANIFEST}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's response and revisit records. Revisits have a null ``payload``.

    Each file is streamed by a single task. The read fails if a record does not match its
    digests or a file's record count differs from the manifest.
    """
    folder = Files(spark, folder).qualified(folder)
    schema = _ddl_to_arrow_schema(_RECORD_COLUMNS)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for record in _read_file(folder, entry["file"], entry["records"]):
                buffer.append(record)
                buffered_bytes += _HEADER_BYTES + len(record["payload"] or b"")
                if buffered_bytes >= READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    manifest = read_manifest(spark, folder)
    partitioned_manifest = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return partitioned_manifest.mapInArrow(read_partition, _RECORD_COLUMNS)


def index_records(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``payload_bytes`` and resolve each revisit to its response.

    A revisit takes the payload size of its response, and that response's page id as ``refers_to``.
    """
    with_sizes = records.withColumn(
        "payload_bytes", F.octet_length("payload").cast("long")
    )
    index = materialize(with_sizes.drop("payload"), "archive-index")
    responses = index.where("record_type = 'response'").selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload_bytes"
    )
    revisits = index.where("record_type = 'revisit'").drop("payload_bytes")
    return union_by_name(
        index.where("record_type = 'response'"),
        skew_safe_join(revisits, responses, "refers_to_record"),
    )


def _ddl_to_arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def _build_sorted_records(
    pages: DataFrame, min_revisit_bytes: int, range_bytes: int, scratch: Scratch
) -> DataFrame:
    """Range-partition and sort pages, preceding each revisit with a row naming its ``original``.

    Revisits are detected from digests alone. Their metadata rows are unioned and sorted with the
    pages to avoid the extra shuffle of a join. A revisit record needs only its metadata row, so
    pages that duplicate a common payload are filtered out before the shuffle.
    """
    keyed_pages = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "CAST(coalesce(url, '') AS BINARY) AS url",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    ).withColumn("content", F.sha2("payload", 256))
    sortable_id = "lpad(hex(page_id ^ shiftleft(1L, 63)), 16, '0')"
    sort_key = f"concat(coalesce({sortable_id}, '-'), md5(concat(unhex(content), url)))"
    keyed_pages = keyed_pages.withColumn("key", F.expr(sort_key))
    digests = scratch.keep(
        keyed_pages.selectExpr(
            "* EXCEPT (payload)",
            "octet_length(payload) AS size",
            "unhex(sha1(payload)) AS sha1",
        )
    )
    candidates = digests.where(F.col("size") >= min_revisit_bytes)
    originals = scratch.keep(
        candidates.groupBy("content", "size")
        .agg(F.expr("max(struct(key, url)) AS original"), F.expr("count(*) AS copies"))
        .where("copies > 1")
    )
    revisits = skew_safe_join(
        candidates, originals, "content", "size", how="inner"
    ).where("key != original.key")
    key_weights = digests.selectExpr("key", f"size + {_HEADER_BYTES}L AS weight")
    total_bytes = key_weights.agg(F.sum("weight")).first()[0] or 0
    bounds = range_bounds(key_weights, min(total_bytes / MIN_RANGES, range_bytes))
    common = originals.where(
        F.expr("size * (copies - 1)") >= total_bytes / COMMON_PAYLOADS
    )
    responses = F.broadcast(common.selectExpr("content", "original.key AS response"))
    pruned_pages = keyed_pages.join(responses, "content", "left").where(
        "response IS NULL OR response = key"
    )
    return (
        union_by_name(pruned_pages, revisits)
        .drop("content", "copies", "response")
        .withColumn("range", range_index(F.col("key"), bounds))
        .repartitionById(len(bounds) + 1, F.col("range"))
        .sortWithinPartitions("key", F.col("original").isNull())
    )


def _build_page_record(row: dict, date: str) -> bytes:
    original = row["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(date + row["key"]),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(row["url"]),
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        fields["WARC-Payload-Digest"] = digest(row["payload"])
        return build_compressed_record(
            fields, build_http_headers(len(row["payload"])) + row["payload"]
        )
    fields |= {
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(row["sha1"]).decode(),
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(date + original["key"]),
        "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return build_compressed_record(fields, build_http_headers(row["size"]))


def _build_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": make_record_id(name),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    metadata = {"software": "hustings", "format": "WARC File Format 1.1"}
    return build_compressed_record(fields, format_header_fields(metadata))


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _write_range(
    folder: str,
    number: int,
    records: Iterator[tuple[int, bytes]],
    date: str,
    file_bytes: int,
) -> Iterator[dict]:
    """Write compressed records, rolling files at ``file_bytes``, and yield manifest entries."""
    filesystem, path = _resolve_filesystem(folder)
    pending = next(records, None)
    for part in itertools.count():
        if not pending:
            return
        stem = f"pages-{number:05d}-{part:05d}"
        tmp_path = f"{path}/_{stem}-{uuid.uuid4().hex}.tmp"
        warcinfo = _build_warcinfo_record(digest(pending[1]), date)
        checksum = hashlib.sha256(warcinfo)
        entry = {"records": 0, "bytes": len(warcinfo), "first_page_id": pending[0]}
        with filesystem.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 20
        ) as out:
            out.write(warcinfo)
            while pending:
                page_id, record = pending
                if entry["records"] and entry["bytes"] + len(record) > file_bytes:
                    break
                out.write(record)
                checksum.update(record)
                entry["records"] += 1
                entry["bytes"] += len(record)
                entry["last_page_id"] = page_id
                pending = next(records, None)
        entry["sha256"] = checksum.hexdigest()
        entry["file"] = f"{stem}-{entry['sha256'][:16]}.warc.gz"
        filesystem.move(tmp_path, f"{path}/{entry['file']}")
        yield entry


def _read_file(folder: str, name: str, expected_count: int) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(folder)
    count = 0
    with filesystem.open_input_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    ) as raw:
        for fields, block in parse_records(gzip.GzipFile(fileobj=raw, mode="rb")):
            record_type = fields["WARC-Type"]
            if record_type == "warcinfo":
                continue
            payload = extract_payload(block) if record_type == "response" else None
            if payload is not None and digest(payload) != fields["WARC-Payload-Digest"]:
                raise ValueError(
                    f"the payload of {fields['WARC-Record-ID']} is damaged"
                )
            count += 1
            yield {
                "file": name,
                "record_id": fields["WARC-Record-ID"],
                "record_type": record_type,
                "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
                "url": fields["WARC-Target-URI"],
                "refers_to_record": fields.get("WARC-Refers-To"),
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                "payload": payload,
            }
    if count != expected_count:
        raise ValueError(
            f"{name} has {count} records, but its manifest lists {expected_count}"
        )
