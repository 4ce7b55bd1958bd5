"""Forecast each funder's daily spend.

The forecast is a weighted sum of the latest day's spend (ads that keep running) and the funder's
trailing average (new ads). The two weights are fitted per horizon by least squares on the pooled
history of all funders, because a single funder's history is too short and too bursty to learn from.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.analytics.spend import funder_daily_spend
from hustings.sources.scratch import materialize

# Window length for a funder's trailing average spend.
LEVEL_DAYS = 7

# Campaigns change as polling day nears, so sample weights decay exponentially with age.
HALF_LIFE_DAYS = 14

# Shrinks the fit towards equal weights on latest and average spend when there is little history.
_RIDGE_PENALTY = 1.0


def forecast_funder_spend(
    facts: DataFrame, origin: date, days_ahead: int = 7
) -> DataFrame:
    """Forecast spend per funder and day for the ``days_ahead`` days after ``origin``.

    Only named funders with facts on or before ``origin`` are included.
    """
    histories = materialize(_build_spend_histories(facts, origin), "histories")
    horizons = histories.withColumn(
        "days_ahead", F.expr(f"explode(sequence(1, {days_ahead}))")
    )
    return (
        horizons.withColumns(_lag_features(F.lit(0)))
        .join(_fit_horizon_weights(horizons), "days_ahead", "left")
        .fillna(0.5, ["kept", "renewed"])
        .select(
            "funding_entity",
            F.date_add(F.lit(origin), "days_ahead").alias("forecast_day"),
            "affiliation_party",
            "days_ahead",
            F.col("latest").alias("latest_spend"),
            F.col("usual").alias("usual_spend"),
            F.expr("greatest(kept * latest + renewed * usual, 0) AS forecast_spend"),
        )
    )


def forecast_error(forecast: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the per-horizon RMSE of a past forecast and of a naive last-value baseline."""
    actual = funder_daily_spend(facts).selectExpr(
        "funding_entity", "delivery_day AS forecast_day", "spend"
    )

    def rmse(prediction_col: str) -> Column:
        return F.expr(f"sqrt(avg(pow({prediction_col} - coalesce(spend, 0), 2)))")

    return (
        forecast.join(actual, ["funding_entity", "forecast_day"], "left")
        .groupBy("days_ahead")
        .agg(
            F.count("*").alias("funders"),
            rmse("forecast_spend").alias("error"),
            rmse("latest_spend").alias("baseline_error"),
        )
    )


def _build_spend_histories(facts: DataFrame, origin: date) -> DataFrame:
    """Build each funder's daily spend ``history`` array, from ``origin`` back to its first day."""
    return (
        funder_daily_spend(facts)
        .withColumn("days_ago", F.datediff(F.lit(origin), "delivery_day"))
        .filter("days_ago >= 0")
        .groupBy("funding_entity", "affiliation_party")
        .agg(
            F.expr("map_from_entries(collect_list(struct(days_ago, spend))) AS by_day")
        )
        .selectExpr(
            "funding_entity",
            "affiliation_party",
            "transform(sequence(0, array_max(map_keys(by_day))), ago -> coalesce(by_day[ago], 0))"
            " AS history",
        )
    )


def _lag_features(days_ago: Column) -> dict[str, Column]:
    trailing_spend = F.slice("history", days_ago + 1, LEVEL_DAYS)
    total = F.aggregate(trailing_spend, F.lit(0.0), lambda acc, spend: acc + spend)
    return {
        "latest": F.get("history", days_ago),
        "usual": total / F.size(trailing_spend),
    }


def _fit_horizon_weights(horizons: DataFrame) -> DataFrame:
    """Fit the ``kept`` and ``renewed`` weights per horizon by ridge regression on past spend.

    Squared errors are divided by the funder's trailing average so that the largest funder does
    not dominate the fit.
    """
    examples = (
        horizons.filter("size(history) > days_ahead")
        .withColumn(
            "days_ago", F.expr("explode(sequence(days_ahead, size(history) - 1))")
        )
        .withColumns(_lag_features(F.col("days_ago")))
        .withColumn("outcome", F.expr("history[days_ago - days_ahead]"))
        .withColumn("weight", F.expr(f"pow(0.5, days_ago / {HALF_LIFE_DAYS})"))
        .filter("usual > 0")
    )
    moments = examples.groupBy("days_ahead").agg(
        F.expr(
            f"sum(weight * latest * latest / usual) + {_RIDGE_PENALTY} AS latest_latest"
        ),
        F.expr("sum(weight * latest) AS latest_usual"),
        F.expr(f"sum(weight * usual) + {_RIDGE_PENALTY} AS usual_usual"),
        F.expr(
            f"sum(weight * latest * outcome / usual) + {_RIDGE_PENALTY / 2} AS latest_outcome"
        ),
        F.expr(f"sum(weight * outcome) + {_RIDGE_PENALTY / 2} AS usual_outcome"),
    )
    return moments.selectExpr(
        "days_ahead",
        "latest_latest * usual_usual - latest_usual * latest_usual AS determinant",
        "(latest_outcome * usual_usual - usual_outcome * latest_usual) / determinant AS kept",
        "(usual_outcome * latest_latest - latest_outcome * latest_usual) / determinant AS renewed",
    )
