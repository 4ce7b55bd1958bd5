"""The CSV files in which other platforms publish their political ads once a week."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.parsing import blank_to_null, csv_fields, evaluated_once
from hustings.operators.relational import last_per_key, skew_safe_join
from hustings.schemas import PLATFORM_RECORDS
from hustings.sources.scratch import materialize


@dataclass(frozen=True)
class DownloadLayout:
    """A platform's file format.

    Attributes:
        fields: What a record's fields hold, by position. Further fields are ignored.
        date_format: How its days are written.
        period_days: If set, a record is one period of so many days in the life of its id.
            Otherwise it has the totals so far of all that its id stands for.
    """

    fields: tuple[str, ...]
    date_format: str
    period_days: int | None = None


LAYOUTS = {
    "search": DownloadLayout(
        ("record_id", "advertiser", "first_day", "currency", "spend"),
        "yyyy-MM-dd",
        period_days=7,
    ),
    "video": DownloadLayout(
        (
            "record_id",
            "currency",
            "spend",
            "impressions",
            "first_day",
            "last_day",
            "advertiser",
        ),
        "dd/MM/yyyy",
    ),
}


def parse_downloads(lines: DataFrame) -> DataFrame:
    """Each line after its download's header as a typed record, or with the ``reason`` it is none.

    A record ends on the day of its download at the latest. Unreadable impressions are null.
    """
    download = ("platform", "downloaded_on")
    headers = lines.groupBy(*download).agg(F.min("line_no").alias("line_no"))
    typed = {
        **{
            name: F.col(f"raw.{name}")
            for name in ("record_id", "advertiser", "currency")
        },
        "first_day": _parse_date_field("first_day"),
        "stated_end": _parse_date_field("last_day"),
        "spend": _field_if_matches("spend", r"[0-9]+(\.[0-9]+)?").cast("double"),
        "impressions": _field_if_matches("impressions", "[0-9]+").try_cast("bigint"),
    }
    period = _by_platform(lambda layout: F.lit(layout.period_days).cast("int"))
    period_end = F.date_add("first_day", period - 1)
    needed_fields = _by_platform(lambda layout: F.lit(len(layout.fields)))
    reason = (
        F.when(~F.col("platform").isin(*LAYOUTS), "unknown_platform")
        .when(F.isnull("fields"), "broken_quoting")
        .when(F.size("fields") < needed_fields, "too_few_fields")
        .when(
            F.expr("record_id IS NULL OR currency IS NULL OR raw.first_day IS NULL"),
            "no_value",
        )
        .when(
            F.expr("first_day IS NULL OR isnull(stated_end) != isnull(raw.last_day)"),
            "bad_date",
        )
        .when(F.expr("first_day > last_day"), "ends_before_start")
        .when(F.isnull("spend"), "bad_spend")
    )
    return (
        skew_safe_join(
            lines,
            materialize(headers, "headers"),
            *download,
            "line_no",
            how="left_anti",
        )
        .withColumn("fields", evaluated_once(csv_fields(F.col("line"))))
        .withColumn("raw", evaluated_once(_by_platform(_named_fields)))
        .withColumns(typed)
        .withColumn(
            "last_day", F.least(F.coalesce(period_end, "stated_end"), "downloaded_on")
        )
        .select(*PLATFORM_RECORDS.columns, "line", reason.alias("reason"))
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Each record as its latest download has it, and there as its last line does."""
    periodic = F.col("platform").isin(
        [name for name in LAYOUTS if LAYOUTS[name].period_days]
    )
    keyed = records.withColumn("period", F.when(periodic, F.col("first_day")))
    latest = last_per_key(
        keyed, ["platform", "record_id", "period"], ["downloaded_on", "line_no"]
    )
    return latest.drop("period")


def _by_platform(value: Callable[[DownloadLayout], Column]) -> Column:
    own = (
        F.when(F.col("platform") == name, value(layout))
        for name, layout in LAYOUTS.items()
    )
    return F.coalesce(*own)


def _named_fields(layout: DownloadLayout) -> Column:
    """The text of every field that any platform has, under its name."""
    names = sorted({name for each in LAYOUTS.values() for name in each.fields})
    texts = {
        name: blank_to_null(F.get("fields", at))
        for at, name in enumerate(layout.fields)
    }
    return F.struct(
        *(texts.get(name, F.lit(None)).cast("string").alias(name) for name in names)
    )


def _field_if_matches(name: str, pattern: str) -> Column:
    text = F.col(f"raw.{name}")
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def _parse_date_field(name: str) -> Column:
    def parse(layout: DownloadLayout) -> Column:
        shape = re.sub("[yMd]", "[0-9]", layout.date_format)
        return F.try_to_date(_field_if_matches(name, shape), layout.date_format)

    return _by_platform(parse)
