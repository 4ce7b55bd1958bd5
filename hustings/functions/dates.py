"""Date expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def wall_clock_timestamp(text: Column | str) -> Column:
    """Parse an ISO timestamp, ignoring its UTC offset; return null if it is malformed.

    Applying the offset would shift an ad that started just after midnight to the previous day.
    """
    local_time_as_utc = F.concat(F.substring(text, 1, 19), F.lit("Z"))
    return F.try_to_timestamp(local_time_as_utc, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def to_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def inclusive_days(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end`` inclusive; less than 1 if they are reversed."""
    return (F.datediff(end, start) + 1).cast("bigint")


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` to ``end``; null if either is null or they are reversed."""
    return F.when(start <= end, F.sequence(start, end))


def trailing_days(day: Column, as_of: Column, lookback_days: int = 5) -> Column:
    """Check whether ``day`` is between ``as_of - lookback_days`` and ``as_of`` inclusive."""
    return day.between(F.date_sub(as_of, lookback_days), as_of)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")
