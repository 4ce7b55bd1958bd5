"""Ad delivery windows and the reporting calendar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.config import ReportRules
from hustings.functions.dates import date_range, inclusive_days, to_day
from hustings.operators.relational import skew_safe_join
from hustings.schemas import DELIVERY_WINDOWS


def with_delivery(ads: DataFrame, as_of: date) -> DataFrame:
    """Add ``delivery_start``, ``delivery_end``, ``currently_running`` and ``days_running``.

    An inactive ad ends on the earlier of ``became_inactive`` and its stop date; its end is null
    if ``became_inactive`` is null. Any other ad ends on its stop date or ``as_of``, whichever
    comes first. ``days_running`` is below 1 if the end precedes the start.
    """
    stop_date = to_day("delivery_stop_time")
    inactive_date = to_day("became_inactive")
    as_of_date = F.lit(as_of)
    is_inactive = F.expr("active IS FALSE")
    max_end_date = F.when(is_inactive, inactive_date).otherwise(as_of_date)
    delivery_columns = {
        "delivery_start": to_day("delivery_start_time"),
        "delivery_end": F.when(stop_date < max_end_date, stop_date).otherwise(
            max_end_date
        ),
        "currently_running": ~is_inactive
        & F.coalesce(stop_date > as_of_date, F.lit(True)),
    }
    return ads.withColumns(delivery_columns).withColumn(
        "days_running", inclusive_days("delivery_start", "delivery_end")
    )


def delivery_window(ads: DataFrame, as_of: date) -> DataFrame:
    """Build the delivery table: one row per ad with its window from :func:`with_delivery`."""
    windows = with_delivery(ads, as_of).withColumnRenamed("id", "ad_id")
    return windows.select(*DELIVERY_WINDOWS.columns)


def attach_delivery(ads: DataFrame, delivery: DataFrame) -> DataFrame:
    """Join ads to their windows in a stored delivery table, dropping unmatched ads."""
    windows = delivery.drop("batch_id").withColumnRenamed("ad_id", "id")
    return skew_safe_join(ads, windows, "id", how="inner")


def delivery_bounds(ads: DataFrame) -> DataFrame:
    """Return one row with the earliest start date and the latest stop date across all ads."""
    return ads.agg(
        to_day(F.min("delivery_start_time")).alias("first_start"),
        to_day(F.max("delivery_stop_time")).alias("last_stop"),
    )


def _calendar_end_expr(rules: ReportRules) -> Column:
    if rules.full_calendar:
        return F.greatest("last_stop", F.lit(rules.as_of))
    return F.coalesce(F.date_sub("last_stop", 1), F.lit(rules.as_of))


def last_calendar_day(ads: DataFrame, rules: ReportRules) -> Column:
    """Return the last day of :func:`day_spine` as a scalar subquery over all ads."""
    return delivery_bounds(ads).select(_calendar_end_expr(rules)).scalar()


def day_spine(bounds: DataFrame, rules: ReportRules) -> DataFrame:
    """Build a date spine with each ``day`` from the first start to the last stop date (exclusive).

    If no ad has a stop date, the spine runs through the reporting date.
    """
    days = date_range(F.col("first_start"), _calendar_end_expr(rules))
    return bounds.select(F.explode(days).alias("day"))


def clip_to_calendar(windows: DataFrame, calendar_end: Column) -> DataFrame:
    """Clip windows to the calendar as ``first_day`` and ``last_day``, dropping empty spans."""
    clipped_bounds = {
        "first_day": F.col("delivery_start"),
        "last_day": F.least("delivery_end", calendar_end),
    }
    return windows.withColumns(clipped_bounds).filter(
        "delivery_end IS NOT NULL AND first_day <= last_day"
    )


def after_cutoff(spans: DataFrame, cutoff: date) -> DataFrame:
    """Clip spans to the days after ``cutoff``, dropping those that end on or before it."""
    first_day = F.greatest("first_day", F.date_add(F.lit(cutoff), 1))
    return spans.filter(F.col("last_day") > F.lit(cutoff)).withColumn(
        "first_day", first_day
    )


def expand_days(spans: DataFrame) -> DataFrame:
    """One row per ``delivery_day`` of each span.

    Generating the days costs as much as the output; joining to a calendar would test every day
    against every ad.
    """
    days = date_range(F.col("first_day"), F.col("last_day"))
    return spans.withColumn("delivery_day", F.explode(days))


def running_counts(windows: DataFrame, *keys: str) -> DataFrame:
    """Count ``running`` ads per key on each ``day`` that is a start date or follows an end date.

    ``started`` counts the ads that start on that day, and ``change`` is the net change in
    ``running``. The cumulative sum is over at most one row per key and day, not one per ad.
    """
    events = windows.selectExpr(
        *keys,
        """inline(array(
            struct(delivery_start AS day, 1 AS started, IF(days_running >= 1, 1, 0) AS change),
            struct(IF(days_running >= 1, delivery_end + 1, NULL) AS day, 0 AS started, -1 AS change)
        ))""",
    )
    return (
        events.filter("day IS NOT NULL")
        .groupBy(*keys, "day")
        .agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
        .withColumn(
            "running", F.sum("change").over(Window.partitionBy(*keys).orderBy("day"))
        )
    )


def day_calendar(ads: DataFrame, rules: ReportRules) -> DataFrame:
    """Return the calendar with daily counts of started and running ads.

    The window functions are unpartitioned, but process only one row per day.
    """
    counts = running_counts(with_delivery(ads, rules.as_of))
    forward_filled_count = F.last("running", ignorenulls=True).over(
        Window.orderBy("day")
    )
    return (
        day_spine(delivery_bounds(ads), rules)
        .join(counts, "day", "left")
        .select(
            "day",
            F.coalesce("started", F.lit(0)).alias("ads_started"),
            forward_filled_count.alias("ads_running"),
        )
    )
