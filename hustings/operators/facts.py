"""Daily facts: each ad's lifetime spend and impression ranges, prorated over its delivery days.

There are two steps. :func:`reported_spans` applies all filters and joins at the ad grain,
producing each ad's *span* of reportable days. :func:`prorate_daily` then explodes the spans to
the daily grain, where only the exchange rates need to be joined.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.config import ReportRules
from hustings.functions.ranges import (
    apportion,
    fill_bounds,
    midpoint,
    prorate,
    to_base_currency,
)
from hustings.operators.delivery import (
    after_cutoff,
    expand_days,
    last_calendar_day,
    with_delivery,
    clip_to_calendar,
)
from hustings.operators.funders import (
    attach_affiliations,
    distinct_affiliations,
    keep_large_funders,
    large_funders,
    resolve_affiliations,
)
from hustings.operators.rates import attach_fx
from hustings.operators.relational import repartition_for_compute
from hustings.schemas import (
    FACT_COLUMNS,
    IMPRESSION_MEASURES,
    LABELLED_FUNDER,
    MEASURES,
    SPEND_MEASURES,
)


def route_ads(ads: DataFrame, base_currency: str) -> DataFrame:
    """Assign each ad a reporting ``route`` based on its funder and currency.

    Ads with no currency and foreign-currency ads with no funder are dropped.
    """
    has_funder = F.col("funding_entity").isNotNull()
    is_base_currency = F.col("currency") == base_currency
    route = (
        F.when(has_funder & is_base_currency, "named_base")
        .when(has_funder & ~is_base_currency, "named_foreign")
        .when(is_base_currency, "undisclosed_base")
    )
    return ads.withColumn("route", route).filter("route IS NOT NULL")


def captured_since(ads: DataFrame, since: datetime) -> DataFrame:
    """Return the ads whose current version was captured after ``since``."""
    return ads.filter(F.col("capture_date_time") > F.lit(since))


def calendar_spans(
    ads: DataFrame, rules: ReportRules, all_ads: DataFrame | None = None
) -> DataFrame:
    """Add each ad's delivery window and calendar-clipped span, renaming ``id`` to ``ad_id``."""
    windows = with_delivery(ads, rules.as_of).withColumnRenamed("id", "ad_id")
    return clip_to_calendar(windows, last_calendar_day(all_ads or ads, rules))


def reported_spans(
    ads: DataFrame,
    labels: DataFrame | None,
    rules: ReportRules,
    resolve: bool = True,
    all_ads: DataFrame | None = None,
) -> DataFrame:
    """Return one row per reported ad with ``first_day``, ``last_day`` and labels, if provided.

    The funder threshold and the calendar depend on the full dataset. If ``ads`` is a subset, pass
    the full dataset or its per-funder summary as ``all_ads``. If ``resolve`` is false, each ad
    has one row per label row of its funder.
    """
    funders = large_funders(all_ads or ads, rules.funder_threshold).select(
        "funding_entity"
    )
    if labels is not None:
        labels = (
            resolve_affiliations(labels) if resolve else labels.select(*LABELLED_FUNDER)
        )
        funders = funders.join(labels, "funding_entity", "left")
    spans = after_cutoff(calendar_spans(ads, rules, all_ads), rules.cutoff)
    return keep_large_funders(route_ads(spans, rules.base_currency), funders)


def _range_measures(metric: str, fill: bool) -> tuple[Column, Column, Column]:
    lower = F.col(f"{metric}_lower")
    upper = F.col(f"{metric}_upper")
    if fill:
        lower, upper = fill_bounds(lower, upper)
    return lower, upper, midpoint(lower, upper)


def prorate_daily(
    spans: DataFrame,
    rates: DataFrame,
    rules: ReportRules,
    fill: bool = True,
    carry_rates: bool = False,
) -> DataFrame:
    """One row per span and ``delivery_day`` with the six daily measures; other columns stay.

    The divisor is the ad's whole run, also where the cutoff, the calendar or a missing rate
    keeps some of its days out. With ``fill`` a missing bound takes the value of the other.
    """
    rate = F.col("gbp_value")
    days = F.col("days_running")
    spend = (
        to_base_currency(amount, rate) for amount in _range_measures("spend", fill)
    )
    totals = {
        **dict(zip(SPEND_MEASURES, spend)),
        **dict(zip(IMPRESSION_MEASURES, _range_measures("impressions", fill))),
    }
    with_rates = attach_fx(expand_days(spans), rates, rules.base_currency, carry_rates)
    return with_rates.withColumns(
        {name: prorate(amount, days) for name, amount in totals.items()}
    )


def scale_measures_by_share(facts: DataFrame, share: Column) -> DataFrame:
    """Scale all six measures by an audience share."""
    return facts.withColumns({name: apportion(F.col(name), share) for name in MEASURES})


def daily_facts(
    ads: DataFrame, rates: DataFrame, labels: DataFrame, rules: ReportRules
) -> DataFrame:
    """Return one row per reported ad and day, excluding foreign-currency days with no rate."""
    facts = prorate_daily(reported_spans(ads, labels, rules), rates, rules)
    return facts.select(*FACT_COLUMNS, "batch_id")


def daily_facts_carried_rates(
    ads: DataFrame, rates: DataFrame, labels: DataFrame, rules: ReportRules
) -> DataFrame:
    """Return daily facts using forward-filled exchange rates, with the ``rate_date`` used."""
    facts = prorate_daily(
        reported_spans(ads, labels, rules), rates, rules, carry_rates=True
    )
    return facts.select(*FACT_COLUMNS, "batch_id", "rate_date")


def daily_facts_unfilled(
    ads: DataFrame,
    rates: DataFrame,
    labels: DataFrame,
    rules: ReportRules,
    since: datetime,
    keep_duplicate_labels: bool = False,
) -> DataFrame:
    """Return facts for ads captured after ``since``, without filling bounds or resolving labels.

    A missing bound stays null, and each distinct label pair of a funder gets the full measures.
    If ``keep_duplicate_labels`` is true, every label row does, including exact duplicates.
    """
    label_rows = labels if keep_duplicate_labels else distinct_affiliations(labels)
    spans = captured_since(reported_spans(ads, label_rows, rules, resolve=False), since)
    return prorate_daily(spans, rates, rules, fill=False).select(*FACT_COLUMNS)


def attach_demographics(df: DataFrame, demographics: DataFrame) -> DataFrame:
    """Join each row to its demographic groups on ``ad_id``, dropping ads that have none."""
    return df.join(demographics.select("ad_id", "age", "gender", "percentage"), "ad_id")


def daily_demographic_facts(
    ads: DataFrame,
    rates: DataFrame,
    labels: DataFrame,
    demographics: DataFrame,
    rules: ReportRules,
    since: datetime,
) -> DataFrame:
    """Return one row per ad, day, demographic group and label row for ads captured after ``since``.

    The funder spend threshold is not applied, and missing bounds stay null. Days are exploded
    last to avoid shuffling the daily rows in a join.
    """
    spans = after_cutoff(calendar_spans(ads, rules), rules.cutoff).filter(
        "currency IS NOT NULL"
    )
    spans = attach_affiliations(captured_since(spans, since), labels)
    groups = repartition_for_compute(
        attach_demographics(spans, demographics), "ad_id", "percentage"
    )
    facts = prorate_daily(groups, rates, rules, fill=False)
    return scale_measures_by_share(facts, F.col("percentage")).select(
        *FACT_COLUMNS, "age", "gender"
    )
