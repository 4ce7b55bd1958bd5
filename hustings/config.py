"""Configuration for the ingestion scope and reporting rules."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

# Allowed values for funder labels.
PARTIES = ("conservative", "labour", "libdem", "green", "brexit", "snp", "plaid")
STANCES = ("leave", "remain", "neutral")

# An ad's canonical URL is this prefix followed by its id.
SNAPSHOT_URL_PREFIX = "https://ads.example/?id="

# Sentinel for the last refresh timestamp, used until the first report refresh.
NEVER_REFRESHED = datetime(2019, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class ReportRules:
    """Rules that determine which ads and dates are included in the reports.

    Attributes:
        as_of: The reporting date. Active ads are counted up to this date.
        base_currency: The reporting currency; spend in other currencies is converted to it.
        cutoff: Dates on or before this date are excluded from the reports.
        funder_threshold: A named funder is reported once its upper spend bounds sum above this.
        creative_threshold: A creative is listed on the days its spend exceeds this amount.
        full_calendar: By default, the calendar ends the day before the latest stop date. If true,
            it includes that date and never ends before ``as_of``.
    """

    as_of: date
    base_currency: str = "GBP"
    cutoff: date = date(2019, 8, 24)
    funder_threshold: int = 10_000
    creative_threshold: float = 100.0
    full_calendar: bool = False


@dataclass(frozen=True)
class Scope:
    """Filters that select which ads in the archive are tracked."""

    country: str = "GB"
    ad_type: str = "POLITICAL_AND_ISSUE_ADS"
    ad_status: str = "ACTIVE"
    platforms: tuple[str, ...] = ("FEED", "PHOTOS", "NETWORK", "CHAT", "STORIES")
