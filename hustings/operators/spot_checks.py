"""Sample ad days with all inputs and results of the daily calculation, for manual checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.config import ReportRules
from hustings.functions.ranges import apportion, prorate, to_base_currency
from hustings.operators.delivery import expand_days
from hustings.operators.facts import attach_demographics, calendar_spans
from hustings.operators.funders import attach_affiliations
from hustings.operators.rates import with_rate_of_day
from hustings.schemas import LABELS

SAMPLE_ROWS = 10

# By default, the previews only include ads that started after these dates.
RECENT_START = date(2019, 11, 1)
LABELLED_START = date(2019, 6, 1)

_AD_DAY_KEYS = ("ad_id", "delivery_day")
_WINDOW_AND_RATE_COLUMNS = (
    "days_running",
    "delivery_start",
    "delivery_end",
    "currency",
    "gbp_value",
)
_RESULT_COLUMNS = ("daily_spend_gbp", "daily_impressions")
_AMOUNT_COLUMNS = ("spend_lower", "impressions_lower", *_RESULT_COLUMNS)


def _spans_started_after(ads: DataFrame, rules: ReportRules, cutoff: date) -> DataFrame:
    return calendar_spans(ads, rules).filter(F.col("delivery_start") > F.lit(cutoff))


def _named_funder_spans(
    ads: DataFrame, labels: DataFrame, rules: ReportRules, cutoff: date
) -> DataFrame:
    spans = _spans_started_after(ads, rules, cutoff).filter(
        "spend_lower > 0 AND funding_entity IS NOT NULL"
    )
    return attach_affiliations(spans, labels)


def _daily_lower_bounds(spans: DataFrame, rates: DataFrame) -> DataFrame:
    """Prorate the lower bounds per day.

    Days without a quoted exchange rate are dropped, even for the base currency.
    """
    days_running = F.col("days_running")
    spend = to_base_currency(F.col("spend_lower"), F.col("gbp_value"))
    ad_days = with_rate_of_day(expand_days(spans), rates).filter(
        "gbp_value IS NOT NULL"
    )
    return ad_days.withColumns(
        {
            "daily_spend_gbp": prorate(spend, days_running),
            "daily_impressions": prorate(F.col("impressions_lower"), days_running),
        }
    )


def preview_daily(
    ads: DataFrame,
    rates: DataFrame,
    rules: ReportRules,
    started_after: date = RECENT_START,
    limit: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the first ad days of recent ads, to check currency conversion and proration."""
    ad_days = _daily_lower_bounds(
        _spans_started_after(ads, rules, started_after), rates
    )
    return (
        ad_days.select(*_AD_DAY_KEYS, *_WINDOW_AND_RATE_COLUMNS, *_AMOUNT_COLUMNS)
        .orderBy(*_AD_DAY_KEYS)
        .limit(limit)
    )


def preview_affiliated(
    ads: DataFrame,
    rates: DataFrame,
    labels: DataFrame,
    rules: ReportRules,
    started_after: date = LABELLED_START,
    limit: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return named funders' first ad days, once per raw label row, to check the label join."""
    return (
        _daily_lower_bounds(
            _named_funder_spans(ads, labels, rules, started_after), rates
        )
        .select(
            *_AD_DAY_KEYS,
            *_WINDOW_AND_RATE_COLUMNS,
            *_AMOUNT_COLUMNS,
            "funding_entity",
            *LABELS,
        )
        .orderBy(*_AD_DAY_KEYS, *LABELS)
        .limit(limit)
    )


def preview_demographic(
    ads: DataFrame,
    rates: DataFrame,
    labels: DataFrame,
    demographics: DataFrame,
    rules: ReportRules,
    started_after: date = LABELLED_START,
    limit: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the first base-currency ad days split by age and gender, to check the weighting."""
    spans = _named_funder_spans(ads, labels, rules, started_after)
    spans = spans.filter(F.col("currency") == rules.base_currency)
    return (
        _daily_lower_bounds(attach_demographics(spans, demographics), rates)
        .withColumns(
            {
                name: apportion(F.col(name), F.col("percentage"))
                for name in _RESULT_COLUMNS
            }
        )
        .orderBy(*_AD_DAY_KEYS, "age", "gender", "percentage", *LABELS)
        .limit(limit)
        .select(
            *_AD_DAY_KEYS,
            *_WINDOW_AND_RATE_COLUMNS,
            "age",
            "gender",
            *_AMOUNT_COLUMNS,
            "funding_entity",
            *LABELS,
        )
    )
