"""Daily exchange rates, quoted in foreign units per unit of the base currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.dates import date_range
from hustings.operators.relational import last_per_key, skew_safe_join, union_by_name
from hustings.schemas import EXCHANGE_RATES


def upsert_fx(rates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Upsert quotes into the rate table, keeping the most recently fetched per currency and day.

    Rates store their fetch time, so a late-arriving older quote never overwrites a newer one.
    """
    merged = union_by_name(rates, quotes)
    latest = last_per_key(merged, EXCHANGE_RATES.key, ["fetched_at", "fetch_id"])
    return latest.select(*EXCHANGE_RATES.columns)


def filter_valid_rates(rates: DataFrame) -> DataFrame:
    """Keep only positive rates, which are safe to divide by."""
    return rates.filter("gbp_value > 0").select("currency", "rate_date", "gbp_value")


def with_rate_of_day(days: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the ``gbp_value`` for each row's currency and exact day, or null if there is no quote."""
    quotes = filter_valid_rates(rates).withColumn("delivery_day", F.col("rate_date"))
    return skew_safe_join(days, quotes, "currency", "delivery_day")


def with_last_known_rate(days: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the latest ``gbp_value`` quoted on or before each row's day, and its ``rate_date``.

    Each quote is forward-filled up to the currency's next one, which turns the as-of join into an
    equi-join. Days after a currency's last quote join to that quote.
    """
    quotes = filter_valid_rates(rates)
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    filled_rates = (
        quotes.withColumn(
            "_until", F.coalesce(F.date_sub(next_rate_date, 1), "rate_date")
        )
        .withColumn("_day", F.explode(date_range(F.col("rate_date"), F.col("_until"))))
        .drop("_until")
    )
    latest_dates = quotes.groupBy("currency").agg(F.max("rate_date").alias("_day"))
    keyed_days = skew_safe_join(days, latest_dates, "currency").withColumn(
        "_day", F.least("_day", "delivery_day")
    )
    return skew_safe_join(keyed_days, filled_rates, "currency", "_day").drop("_day")


def attach_fx(
    days: DataFrame, rates: DataFrame, base_currency: str, forward_fill: bool = False
) -> DataFrame:
    """Add ``gbp_value`` and ``rate_date`` to ad days, dropping foreign-currency rows with no rate.

    Rates are quoted on business days only; ``forward_fill`` fills gaps with the last known rate.
    The base currency needs no quote: its rate is 1 and its ``rate_date`` is null.
    """
    with_rates = (with_last_known_rate if forward_fill else with_rate_of_day)(
        days, rates
    )
    is_foreign = F.col("currency") != base_currency
    return with_rates.withColumns(
        {
            "gbp_value": F.when(is_foreign, F.col("gbp_value")).otherwise(1.0),
            "rate_date": F.when(is_foreign, F.col("rate_date")),
        }
    ).filter("gbp_value IS NOT NULL")
