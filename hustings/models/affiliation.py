"""Predict party and stance with text classifiers trained on hand-labelled funders' ads.

The train/test split is by funder to avoid leakage between one funder's very similar ads. Every
funder has equal weight in training, regardless of how many ads it runs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import text_digest, words
from hustings.models.holdout import holdout_split
from hustings.models.word_cues import (
    PRIOR_TOKEN,
    predict_labels,
    fit_word_log_odds,
    model_table,
)
from hustings.operators.funders import resolve_affiliations
from hustings.operators.relational import skew_safe_join
from hustings.operators.reports import with_creative_key
from hustings.schemas import CREATIVE, Table
from hustings.sources.scratch import Scratch
from hustings.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

PARTY_MODEL = model_table("party_model")
STANCE_MODEL = model_table("stance_model")

FUNDER_PARTIES = Table(
    "predicted_funder_parties",
    {
        **dict.fromkeys(
            ("funding_entity", "known_party", "split", "predicted_party"), "string"
        ),
        "confidence": "double",
    },
    key=("funding_entity",),
)
AD_STANCES = Table(
    "predicted_ad_stances",
    {
        "ad_id": "bigint",
        **dict.fromkeys(
            ("funding_entity", "known_stance", "split", "predicted_stance"), "string"
        ),
        "confidence": "double",
    },
    key=("ad_id",),
)


def predict_funder_party(
    warehouse: Warehouse, ads: DataFrame, labels: DataFrame
) -> DataFrame:
    """Train and save :data:`PARTY_MODEL`, then store and return a party for every named funder.

    The test and baseline accuracy are stored as a warehouse mark under the model's name.
    """
    funders = _split_funders(ads, labels, "affiliation_party")
    with Scratch(warehouse.spark, "party") as scratch, warehouse.transaction() as txn:
        creatives = scratch.keep(_weighted_funder_creatives(ads))
        model = _train(txn, PARTY_MODEL, creatives, funders, scratch)
        scored = funders.join(
            predict_labels(creatives, "funding_entity", model), "funding_entity", "left"
        )
        parties = scored.withColumnsRenamed(
            {"label": "known_party", "predicted": "predicted_party"}
        )
        txn.overwrite(FUNDER_PARTIES, parties)
        _report_accuracy(txn, PARTY_MODEL, txn.read(FUNDER_PARTIES), "party")
    return warehouse.read(FUNDER_PARTIES)


def predict_ad_stance(
    warehouse: Warehouse, ads: DataFrame, labels: DataFrame
) -> DataFrame:
    """Train and save :data:`STANCE_MODEL`, then store and return a stance for every ad.

    The test and baseline accuracy are stored as a warehouse mark under the model's name.
    """
    funders = _split_funders(ads, labels, "affiliation_brexit")
    with Scratch(warehouse.spark, "stance") as scratch, warehouse.transaction() as txn:
        model = _train(
            txn,
            STANCE_MODEL,
            scratch.keep(_weighted_funder_creatives(ads)),
            funders,
            scratch,
        )
        scored = skew_safe_join(
            score_ads(ads, model), funders, "funding_entity"
        ).selectExpr(
            "id AS ad_id",
            "funding_entity",
            "label AS known_stance",
            "coalesce(split, 'unlabelled') AS split",
            "predicted AS predicted_stance",
            "confidence",
        )
        txn.overwrite(AD_STANCES, scored)
        _report_accuracy(txn, STANCE_MODEL, txn.read(AD_STANCES), "stance")
    return warehouse.read(AD_STANCES)


def score_funders(ads: DataFrame, model: DataFrame) -> DataFrame:
    """Score the named funders in ``ads`` with a saved model."""
    return predict_labels(_weighted_funder_creatives(ads), "funding_entity", model)


def score_ads(ads: DataFrame, model: DataFrame) -> DataFrame:
    """Score ``ads`` with a saved model. Each distinct creative is scored once."""
    creatives = _tokenize_creatives(ads.select(*CREATIVE).distinct()).select(
        text_digest(*CREATIVE).alias("creative_key"),
        "words",
        F.lit(1.0).alias("weight"),
    )
    scores = predict_labels(creatives, "creative_key", model)
    return skew_safe_join(with_creative_key(ads), scores, "creative_key").drop(
        "creative_key"
    )


def _tokenize_creatives(creatives: DataFrame) -> DataFrame:
    return creatives.withColumn(
        "words", F.array_distinct(words(F.concat_ws(" ", *CREATIVE)))
    )


def _weighted_funder_creatives(ads: DataFrame) -> DataFrame:
    """Tokenize each named funder's distinct creatives, with weights that sum to 1 per funder."""
    creatives = (
        ads.filter("funding_entity IS NOT NULL")
        .select("funding_entity", *CREATIVE)
        .distinct()
    )
    weights = creatives.groupBy("funding_entity").agg(F.expr("1 / count(*) AS weight"))
    weighted = skew_safe_join(_tokenize_creatives(creatives), weights, "funding_entity")
    return weighted.select("funding_entity", "words", "weight")


def _split_funders(ads: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return each named funder with its known ``label`` and assigned ``split``."""
    return (
        ads.filter("funding_entity IS NOT NULL")
        .groupBy("funding_entity")
        .agg(F.min("id").alias("first_ad_id"))
        .join(resolve_affiliations(labels), "funding_entity", "left")
        .select(
            "funding_entity",
            F.col(label_col).alias("label"),
            holdout_split(label_col, "first_ad_id", unknown="unlabelled").alias(
                "split"
            ),
        )
    )


def _train(
    txn: Transaction,
    table: Table,
    creatives: DataFrame,
    funders: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    examples = skew_safe_join(
        creatives, funders.filter("split = 'train'"), "funding_entity", how="inner"
    )
    txn.overwrite(table, fit_word_log_odds(examples, scratch))
    return txn.read(table)


def _report_accuracy(
    txn: Transaction, model: Table, scored: DataFrame, target: str
) -> None:
    """Log and store mean per-funder test accuracy for the model and a majority-class baseline."""
    priors = txn.read(model).filter(F.col("word") == PRIOR_TOKEN)
    majority_label = priors.agg(F.expr("max_by(label, struct(cue, label))")).scalar()
    prediction_cols = {"accuracy": f"predicted_{target}", "baseline": "commonest"}
    accuracy_exprs = (
        F.expr(f"avg(int({col} = known_{target})) AS {name}")
        for name, col in prediction_cols.items()
    )
    per_funder = (
        scored.filter("split = 'test'")
        .withColumn("commonest", majority_label)
        .groupBy("funding_entity")
        .agg(*accuracy_exprs)
    )
    means = (F.avg(name).alias(name) for name in prediction_cols)
    metrics = (
        per_funder.agg(F.count("*").alias("test_funders"), *means).first().asDict()
    )
    logger.info("%s on held-out funders: %s", model.name, metrics)
    txn.set_mark(model.name, metrics)
