"""Parse raw responses from the exchange-rate service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.dates import to_day, trailing_days
from hustings.functions.parsing import json_number, json_object

# Rates keyed by date and then by currency, declared as strings because some are sent quoted.
RESPONSE_SCHEMA = "struct<rates:map<string,map<string,string>>>"

# Each request covers the fetch date and this many preceding days.
LOOKBACK_DAYS = 5


def read_fx_rates(
    responses: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return one row per positive exchange rate within its response's requested date range."""
    rates = (
        responses.withColumn("response", json_object("body", RESPONSE_SCHEMA))
        .select(
            "fetch_id", "fetched_at", F.explode("response.rates").alias("day", "quotes")
        )
        .select("*", F.explode("quotes").alias("currency", "quote"))
        .select(
            "currency",
            F.try_to_date("day", "yyyy-MM-dd").alias("rate_date"),
            json_number(F.col("quote"), "double").alias("gbp_value"),
            "fetch_id",
            "fetched_at",
        )
    )
    in_requested_range = trailing_days(
        F.col("rate_date"), to_day("fetched_at"), lookback_days
    )
    return rates.filter(in_requested_range & (F.col("gbp_value") > 0))
