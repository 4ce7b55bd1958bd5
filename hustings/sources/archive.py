"""Parse raw ad archive responses from JSON into typed sightings and rejected records.

A response is one page of search results. Each element of its ``data`` list is an entry, and an
entry with a valid ad id is a sighting of that ad.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.dates import wall_clock_timestamp
from hustings.functions.parsing import (
    canonical_url,
    extract_ad_id,
    json_number,
    json_object,
)
from hustings.schemas import ARCHIVE_PAGES, CREATIVE, QUARANTINED_RESPONSES
from hustings.sources.json_lines import parse_json_lines, select_valid_rows
from hustings.sources.scratch import materialize

# The unique key of a sighting, and the columns that sort sightings in ingestion order.
SIGHTING_KEY = ("response_id", "list_pos")
ARRIVAL_ORDER = ("batch_id", *SIGHTING_KEY)

_RESPONSE_COLUMNS = tuple(name for name in ARCHIVE_PAGES.columns if name != "body")


class _FieldMapping(NamedTuple):
    """The source JSON field, declared type and conversion function for an output column."""

    name: str
    sql_type: str = "string"
    convert: Callable[[Column], Column] = lambda value: value


def _timestamp_field(name: str) -> _FieldMapping:
    return _FieldMapping(name, "string", wall_clock_timestamp)


def _bound_field(name: str, bound_key: str) -> _FieldMapping:
    # Numbers are declared as strings because the archive sends them both quoted and unquoted.
    return _FieldMapping(
        name,
        "struct<lower_bound:string,upper_bound:string>",
        lambda bounds: json_number(bounds[bound_key], "bigint"),
    )


def _distribution_field(name: str, *labels: str) -> _FieldMapping:
    """Map an array of audience shares, keeping those with all labels and a numeric percentage."""

    def is_valid_share(share: Column) -> Column:
        is_complete = share["percentage"].isNotNull()
        for label in labels:
            is_complete &= share[label].isNotNull()
        return is_complete

    def parse_share(share: Column) -> Column:
        percentage = json_number(share["percentage"], "double").alias("percentage")
        return F.struct(*(share[label].alias(label) for label in labels), percentage)

    share_ddl = ",".join(f"{field}:string" for field in (*labels, "percentage"))
    return _FieldMapping(
        name,
        f"array<struct<{share_ddl}>>",
        lambda shares: F.coalesce(
            F.filter(F.transform(shares, parse_share), is_valid_share), F.array()
        ),
    )


_AD_FIELD_MAPPINGS = {
    "creation_time": _timestamp_field("ad_creation_time"),
    **{name: _FieldMapping(f"ad_{name}") for name in CREATIVE},
    "delivery_start_time": _timestamp_field("ad_delivery_start_time"),
    "delivery_stop_time": _timestamp_field("ad_delivery_stop_time"),
    **{
        name: _FieldMapping(name)
        for name in ("currency", "page_id", "page_name", "funding_entity")
    },
    "spend_lower": _bound_field("spend", "lower_bound"),
    "spend_upper": _bound_field("spend", "upper_bound"),
    "impressions_lower": _bound_field("impressions", "lower_bound"),
    "impressions_upper": _bound_field("impressions", "upper_bound"),
    "regions": _distribution_field("region_distribution", "region"),
    "demographics": _distribution_field("demographic_distribution", "age", "gender"),
    "platforms": _FieldMapping("publisher_platforms", "array<string>"),
}
AD_FIELDS = tuple(_AD_FIELD_MAPPINGS)


def page_schema(fields: Sequence[str] = AD_FIELDS) -> str:
    """Return the response body schema, pruned to what the ad id and ``fields`` require."""
    field_types = {"ad_snapshot_url": "string"}
    field_types |= {
        _AD_FIELD_MAPPINGS[name].name: _AD_FIELD_MAPPINGS[name].sql_type
        for name in fields
    }
    entry_ddl = ",".join(f"{name}:{sql_type}" for name, sql_type in field_types.items())
    return f"struct<data:array<struct<{entry_ddl}>>,paging:struct<next:string>,error:string>"


def read_ad_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a crawler's JSON Lines output, with one response and its request per line.

    Truncated or incomplete lines are dropped; the jobs also quarantine them.
    """
    return select_valid_rows(parse_json_lines(spark, path, ARCHIVE_PAGES))


def deduplicate_responses(pages: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``."""
    return pages.dropDuplicates(["response_id"])


def deduplicate_wide_responses(pages: DataFrame) -> DataFrame:
    """Deduplicate wide rows like :func:`deduplicate_responses`, shuffling only the duplicates."""
    duplicate_counts = pages.groupBy("response_id").count().filter("count > 1")
    duplicate_ids = materialize(duplicate_counts.select("response_id"), "repeated")
    deduplicated = deduplicate_responses(
        pages.join(duplicate_ids, "response_id", "left_semi")
    )
    return pages.join(duplicate_ids, "response_id", "left_anti").unionByName(
        deduplicated
    )


def deduplicate_sightings(entries: DataFrame) -> DataFrame:
    """Deduplicate entries from responses that were ingested more than once."""
    return entries.dropDuplicates(SIGHTING_KEY)


def parse_pages(pages: DataFrame, fields: Sequence[str] = AD_FIELDS) -> DataFrame:
    """Parse each body into ``entries`` and ``entry_count``, or set ``fault`` if it is invalid.

    An invalid response has null entries; ``error_message`` holds the archive's error message.
    ``ends_crawl`` is true for a parseable response with no next-page link.
    """
    page = F.col("page")
    entries = F.when(page["error"].isNull(), page["data"])
    rejection_reason = (
        F.when(page.isNull(), "unreadable_body")
        .when(page["error"].isNotNull(), "error_response")
        .when(page["data"].isNull(), "no_data")
    )
    return (
        pages.withColumn("page", json_object("body", page_schema(fields)))
        .withColumns(
            {
                "fault": rejection_reason,
                "error_message": F.from_json(page["error"], "message string")[
                    "message"
                ],
                "ends_crawl": page.isNotNull() & page["paging"]["next"].isNull(),
                "entries": entries,
                "entry_count": F.coalesce(F.array_size(entries), F.lit(0)),
            }
        )
        .drop("page")
    )


def flatten_ads(entries: DataFrame, fields: Sequence[str] = AD_FIELDS) -> DataFrame:
    """Add the ad's ``id``, its canonical ``snapshot_url`` and typed ``fields`` from ``entry``."""
    typed_columns = {
        name: _AD_FIELD_MAPPINGS[name].convert(
            F.col(f"entry.{_AD_FIELD_MAPPINGS[name].name}")
        )
        for name in fields
    }
    return entries.withColumn("id", extract_ad_id("entry.ad_snapshot_url")).withColumns(
        {"snapshot_url": canonical_url(F.col("id")), **typed_columns}
    )


def read_sightings(
    pages: DataFrame, fields: Sequence[str] = AD_FIELDS, keep_copies: bool = False
) -> DataFrame:
    """Return one row per sighting with the response columns, ``list_pos``, ad id and ``fields``.

    Bodies are parsed map-side, and sightings are not shuffled. ``keep_copies`` also skips
    response deduplication, for callers whose results are unaffected by duplicates.
    """
    entries = parse_pages(
        pages if keep_copies else deduplicate_wide_responses(pages), fields
    ).select(*_RESPONSE_COLUMNS, F.posexplode("entries").alias("list_pos", "entry"))
    return flatten_ads(entries, fields).filter("id IS NOT NULL").drop("entry")


def parse_and_validate_entries(
    pages: DataFrame, fields: Sequence[str] = AD_FIELDS
) -> DataFrame:
    """Parse responses into sightings and rejected records in a single pass.

    Split the result with :func:`select_sightings` and :func:`select_rejected_records`. Every
    response has at least one row. Its raw ``body`` is kept only on its first rejected row.
    """
    missing_id_flags = F.transform(
        "entries", lambda entry: extract_ad_id(entry["ad_snapshot_url"]).isNull()
    )
    body_expr = """
        CASE
            WHEN fault IS NOT NULL THEN array(body)
            WHEN first_fault > 0 THEN array_repeat(string(NULL), first_fault - 1) || array(body)
            ELSE array()
        END AS body
    """
    entries = (
        parse_pages(pages, fields)
        .withColumn("first_fault", F.array_position(missing_id_flags, True).cast("int"))
        .selectExpr(
            "* EXCEPT (body, entries)", "coalesce(entries, array()) AS entry", body_expr
        )
        .selectExpr(
            "* EXCEPT (body, entry)", "posexplode_outer(arrays_zip(entry, body))"
        )
        .selectExpr(
            "* EXCEPT (pos, col)", "IF(fault IS NULL, pos, NULL) AS list_pos", "col.*"
        )
    )
    no_ad_id = "list_pos IS NOT NULL AND id IS NULL"
    return flatten_ads(entries, fields).selectExpr(
        "* EXCEPT (entry, first_fault)",
        f"IF({no_ad_id}, 'no_ad_id', fault) AS reason",
        f"IF({no_ad_id}, entry.ad_snapshot_url, error_message) AS detail",
    )


def select_sightings(validated_entries: DataFrame) -> DataFrame:
    """Return entries with a valid ad id, including those from duplicate responses."""
    return validated_entries.filter("id IS NOT NULL").drop("reason", "detail", "body")


def select_rejected_records(validated_entries: DataFrame) -> DataFrame:
    """Return deduplicated invalid responses and entries, with rejection reasons and raw bodies."""
    rejected_records = validated_entries.filter("reason IS NOT NULL").select(
        *QUARANTINED_RESPONSES.columns
    )
    return deduplicate_sightings(rejected_records)
