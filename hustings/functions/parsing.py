"""Expressions that parse raw text into typed values, returning null for malformed input."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hustings.config import SNAPSHOT_URL_PREFIX

# Captures the ad id in a snapshot URL.
AD_ID_PATTERN = r"id=([0-9]+)&"

# A cast alone would also accept "NaN", "1d" and hexadecimal numbers.
_NOT_DECIMAL_PATTERN = r"[^0-9.eE+-]"

# Matches one RFC 4180 field. Possessive quantifiers avoid a regex stack overflow on long fields.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
CSV_RECORD_PATTERN = rf"{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mistyped",
}


def extract_ad_id(url: Column | str) -> Column:
    """Extract the ad id from a snapshot URL; return null if it is missing or overflows a bigint."""
    return F.regexp_extract(url, AD_ID_PATTERN, 1).try_cast("bigint")


def canonical_url(ad_id: Column, prefix: str = SNAPSHOT_URL_PREFIX) -> Column:
    """Build an ad's canonical URL, without the request parameters that the archive includes."""
    return F.concat(F.lit(prefix), ad_id.cast("string"))


def json_number(text: Column, sql_type: str) -> Column:
    """Parse a quoted or unquoted JSON number as a ``"bigint"`` or a finite ``"double"``."""
    number = text.try_cast(sql_type)
    if sql_type == "bigint":
        return number
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    finite_number = F.nanvl(number % math.inf, F.lit(None))
    return F.when(~text.rlike(_NOT_DECIMAL_PATTERN), finite_number)


def blank_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace is not trimmed."""
    return F.nullif(text, F.lit(""))


def evaluated_once(expr: Column) -> Column:
    """Wrap a selected expression so that downstream filters and projections do not re-evaluate it.

    Catalyst inlines a column's expression into the filters that use it, unless it is a generator.
    """
    return F.explode(F.array(expr))


def json_object(text: Column | str, schema: str) -> Column:
    """Parse JSON into the struct type ``schema``; return null unless it is one complete object.

    Spark's parser accepts trailing text and may return partial results for a truncated object. To
    detect both, the text is wrapped in an envelope that must parse to exactly its own two keys.
    The second key is a hash of the text, so the input cannot spoof it. A type mismatch would null
    out the entire enclosing array, so those rare documents are reparsed as a variant, where only
    the mismatched value becomes null.

    As with :func:`evaluated_once`, the result must be selected as a top-level column.
    """
    hash_key = F.xxhash64(text).cast("string")
    prefix = F.lit('{"members":{"value":')
    suffix = F.lit('":null},"closed":true}')
    envelope = F.concat(prefix, text, F.lit(',"'), hash_key, suffix)
    envelope_schema = f"members map<string,{schema}>, closed boolean, mistyped string"

    def unwrap(parsed: Column) -> Column:
        variant = F.try_parse_json(parsed["mistyped"])
        reparsed = F.try_variant_get(variant, "$.members.value", schema)
        keys_match = F.map_keys(parsed["members"]) == F.array(F.lit("value"), hash_key)
        return F.when(
            parsed["closed"] & keys_match,
            F.coalesce(reparsed, parsed["members"]["value"]),
        )

    parsed_once = F.array(F.from_json(envelope, envelope_schema, _STRICT_JSON))
    return F.explode(F.transform(parsed_once, unwrap))


def csv_fields(record: Column) -> Column:
    """Split an RFC 4180 record into unquoted fields; return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({CSV_FIELD_PATTERN}),")
    )
    return F.when(
        record.rlike(rf"\A{CSV_RECORD_PATTERN}\z"), F.transform(fields, unquote)
    )
