"""Impute spend for ads that have no spend range in the archive."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.dates import inclusive_days, to_day
from hustings.functions.ranges import best_estimate
from hustings.models.holdout import holdout_split
from hustings.schemas import Table
from hustings.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SPEND_ESTIMATES = Table(
    "spend_estimates",
    {
        "ad_id": "bigint",
        "known_spend": "double",
        "split": "string",
        "predicted_spend": "double",
    },
    key=("ad_id",),
)

# Declared spend bounds fit in a bigint, and the log of the largest bigint is just below this cap.
_MAX_LOG_SPEND = 44.0


def impute_missing_spend(warehouse: Warehouse, ads: DataFrame) -> DataFrame:
    """Store and return an estimate of every ad's spend in its own currency.

    Spend follows a power law in impressions and scales with the currency, so log spend can be
    fitted by linear regression in one pass. The test error and the error of the best constant
    baseline are stored as a warehouse mark under the table's name.
    """
    spend = best_estimate("spend")
    features = _feature_columns()
    examples = ads.select(
        F.col("id").alias("ad_id"),
        F.when(spend >= 0, spend).alias("known_spend"),
        F.to_json(F.struct("currency")).alias("currency"),
        *(feature.cast("double").alias(name) for name, feature in features.items()),
    ).withColumns(
        {
            "split": holdout_split("known_spend", "ad_id", unknown="missing"),
            "label": F.log1p("known_spend"),
        }
    )
    train = examples.filter("split = 'train'")
    if train.isEmpty():
        estimates = examples.withColumn("predicted_spend", F.lit(None))
    else:
        stages = [
            StringIndexer(inputCol="currency", outputCol="code", handleInvalid="keep"),
            OneHotEncoder(inputCol="code", outputCol="unit"),
            VectorAssembler(inputCols=[*features, "unit"], outputCol="features"),
            LinearRegression(regParam=1e-3),
        ]
        predicted_spend = F.expr(
            f"expm1(least(greatest(prediction, 0), {_MAX_LOG_SPEND}))"
        )
        model = Pipeline(stages=stages).fit(train)
        estimates = model.transform(examples).withColumn(
            "predicted_spend", predicted_spend
        )
    with warehouse.transaction() as txn:
        txn.overwrite(SPEND_ESTIMATES, estimates)
        metrics = evaluate_spend_estimates(txn.read(SPEND_ESTIMATES)).first().asDict()
        txn.set_mark(SPEND_ESTIMATES.name, metrics)
    logger.info("spend estimates on held-out ads: %s", metrics)
    return warehouse.read(SPEND_ESTIMATES)


def evaluate_spend_estimates(estimates: DataFrame) -> DataFrame:
    """Return one row with the test RMSLE of the estimates and of the best constant baseline."""
    return estimates.filter("split = 'test'").selectExpr(
        "count(*) AS test_ads",
        "sqrt(avg(pow(log1p(predicted_spend) - log1p(known_spend), 2))) AS error",
        "stddev_pop(log1p(known_spend)) AS baseline",
    )


def _feature_columns() -> dict[str, Column]:
    """Build log-scaled impression and duration features, with missing-value indicators."""
    last_seen = F.least("delivery_stop_time", "capture_date_time")
    inputs = {
        "impressions": best_estimate("impressions"),
        "days": inclusive_days(to_day("delivery_start_time"), to_day(last_seen)),
    }
    logs = {
        f"log_{name}": F.log1p(F.greatest(col, F.lit(0)))
        for name, col in inputs.items()
    }
    null_flags = {f"{name}_unknown": col.isNull() for name, col in inputs.items()}
    return {
        **logs,
        **null_flags,
        "log_impressions_squared": F.pow(logs["log_impressions"], 2),
    }
