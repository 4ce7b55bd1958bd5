"""Tests for column expressions on hand-picked values. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from hustings.functions import dates, parsing, ranges, text
from tests.rows import settings


def assert_maps(spark, expression, cases: dict, sql_type: str = "string") -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"value {sql_type}")
    results = df.select("value", expression(F.col("value"))).collect()
    assert dict(map(tuple, results)) == cases


def test_extract_ad_id_returns_first_digits_between_id_and_ampersand(spark):
    cases = {
        "?id=12&x=1": 12,
        "?id=12": None,
        "?page_id=7&id=12&": 7,
        "?id=007&": 7,
        "?id=9223372036854775808&": None,
        "?id=١٢&": None,
        None: None,
    }
    assert_maps(spark, parsing.extract_ad_id, cases)


def test_wall_clock_timestamp_is_independent_of_session_time_zone(spark):
    cases = {
        "2019-09-01T00:30:00+0100": datetime(2019, 9, 1, 0, 30),
        "2019-09-01T23:30:00": datetime(2019, 9, 1, 23, 30),
        "2019-02-30T10:00:00+0000": None,
        "2019-09-01": None,
        "": None,
    }
    date_cases = {
        raw: timestamp and timestamp.date() for raw, timestamp in cases.items()
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_maps(spark, dates.wall_clock_timestamp, cases)
        assert_maps(
            spark,
            lambda value: dates.to_day(dates.wall_clock_timestamp(value)),
            date_cases,
        )


def test_date_range_is_null_when_start_is_after_end(spark):
    end = date(2019, 9, 2)
    cases = {
        date(2019, 9, 1): [date(2019, 9, 1), end],
        date(2019, 9, 3): None,
        None: None,
    }
    assert_maps(spark, lambda start: dates.date_range(start, F.lit(end)), cases, "date")


def test_json_number_accepts_only_finite_decimal_literals(spark):
    doubles = {"0.25": 0.25, "1E-2": 0.01, "-3": -3.0}
    doubles |= dict.fromkeys(["NaN", "Infinity", "1e999", "1d", "0x1p3", "", None])
    assert_maps(spark, lambda value: parsing.json_number(value, "double"), doubles)
    integers = {"199": 199, "-1": -1, "1.5": None, ">1k": None, "": None}
    assert_maps(spark, lambda value: parsing.json_number(value, "bigint"), integers)


def test_json_object_rejects_malformed_objects_and_nulls_only_type_mismatches(spark):
    cases = {
        ' {"items": [{"n": 1}], "other": 2} ': ([(1,)],),
        '{"items": [7, {"n": 2}, {"n": [3]}]}': ([None, (2,), (None,)],),
        "{}": (None,),
    }
    malformed = [
        '{"items": []',
        '{"items": []}}',
        "{} {}",
        "[{}]",
        "{'a': 1}",
        "",
        None,
    ]
    for suffix in (
        '"x":1',
        '"paging":{"next":"2"}',
        '"value":{}',
        '"x":null},"closed":true}',
    ):
        malformed.append('{"items": []},' + suffix)
    cases |= dict.fromkeys(malformed)
    schema = "struct<items:array<struct<n:int>>>"
    assert_maps(spark, lambda value: parsing.json_object(value, schema), cases)


def test_csv_fields_follow_rfc_4180(spark):
    many_quotes = '"' * 20_000
    cases = {
        'a,"b,""c""\nd",,\\': ["a", 'b,"c"\nd', "", "\\"],
        "": [""],
        f'"{many_quotes}"': ['"' * 10_000],
        'a"b': None,
        '"a"b': None,
        '"a': None,
    }
    assert_maps(spark, parsing.csv_fields, cases)


def test_best_estimate_uses_non_null_bounds(spark):
    max_bigint = 2**63 - 1
    bounds = [(0, 99), (400, None), (None, 7), (None, None), (max_bigint, max_bigint)]
    df = spark.createDataFrame(bounds, "spend_lower bigint, spend_upper bigint")
    estimates = [row[0] for row in df.select(ranges.best_estimate("spend")).collect()]
    assert estimates == [49.5, 400, 7, None, float(max_bigint)]


def test_phrases_are_distinct_word_trigrams(spark):
    cases = {
        "Vote, 4 BETTER büses!": ["vote better büses"],
        "go on go on go": ["go on go", "on go on"],
        "two words": [],
        "": [],
    }
    assert_maps(spark, lambda value: text.phrases(text.words(value)), cases)


def test_text_digest_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ("ab", "c"),
        ("a", "bc"),
    ]
    df = spark.createDataFrame(pairs, "x string, y string")
    assert df.select(text.text_digest("x", "y")).distinct().count() == len(pairs)


def test_link_domain_requires_at_least_two_host_labels(spark):
    cases = {
        " HTTPS://WWW.Oak.example/act ": "oak.example",
        "news.oak.example:80": "news.oak.example",
        "www.example": None,
        "oak.example\n": None,
        "Add your name": None,
    }
    assert_maps(spark, text.link_domain, cases)


def test_name_key_normalises_names_but_preserves_accents(spark):
    cases = {
        "  The OAK-Trust, Ltd. ": "the oak trust",
        "ｅｌｍ Café 2": "elm café 2",
        "Limited Editions Limited Ltd": "limited editions limited",
        "Unlimited": "unlimited",
        "Ltd": "",
    }
    assert_maps(spark, text.name_key, cases)
