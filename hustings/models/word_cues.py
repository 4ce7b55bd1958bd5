"""A naive Bayes text classifier whose model is a table of per-word log-odds.

Manual labels are scarce, and most words in an ad relate to its issue or location. Each word's
log-odds are therefore shrunk by the fraction of its between-label variation expected by chance,
which drops most words entirely. The model is human-readable for labellers, and sums use
fixed-point arithmetic so that predictions are deterministic.

*Examples* are rows with an array of distinct ``words`` and a sample ``weight``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.operators.relational import skew_safe_join
from hustings.schemas import Table
from hustings.sources.scratch import Scratch

# Sentinel token appended to every text; its weights encode the class priors.
PRIOR_TOKEN = ""

# Pseudo-count, in examples, for smoothing a word's per-label rate towards its overall rate.
SMOOTHING = 5.0

# A word's total weight must exceed this, which excludes names used by only one funder.
MIN_USES = 1.001

_FIXED_POINT_SCALE = 2.0**36


def model_table(name: str) -> Table:
    """Return the table definition for a model, which stores log-odds per word and label."""
    columns = {"word": "string", "label": "string", "cue": "double"}
    return Table(name, columns, key=("word", "label"))


def _explode_words(examples: DataFrame, *columns: str) -> DataFrame:
    word = F.explode(F.array_append("words", PRIOR_TOKEN)).alias("word")
    return examples.select(*columns, "weight", word)


def _fixed_point_sum(value: Column) -> Column:
    return F.sum(F.rint(value * _FIXED_POINT_SCALE).cast("bigint")) / _FIXED_POINT_SCALE


def fit_word_log_odds(examples: DataFrame, scratch: Scratch) -> DataFrame:
    """Fit the model on examples with a ``label`` and return rows for a :func:`model_table`."""
    counts = scratch.keep(
        _explode_words(examples, "label")
        .groupBy("word", "label")
        .agg(_fixed_point_sum(F.col("weight")).alias("uses"))
        .groupBy("word")
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(label, uses)))) AS by_label"
            ),
            _fixed_point_sum(F.col("uses")).alias("total"),
        )
    )
    class_sizes = (
        counts.filter(F.col("word") == PRIOR_TOKEN)
        .select(F.struct("by_label", "total"))
        .scalar()
    )
    contingency_sql = """
        transform(map_entries(sizes.by_label), size -> struct(
            size.key AS label,
            size.value AS size,
            coalesce(by_label[size.key], 0) AS seen,
            size.value * rate AS expected
        )) AS cells
    """
    chi_square = F.expr(
        "aggregate(cells, 0D, (sum, c) -> sum + pow(c.seen - c.expected, 2) / c.expected)"
    )
    is_prior = F.col("word") == PRIOR_TOKEN
    smoothed_rate = (F.col("seen") + SMOOTHING * F.col("rate")) / (
        F.col("size") + SMOOTHING
    )
    log_odds = F.col("beyond_chance") * F.log(smoothed_rate / F.col("rate"))
    return (
        counts.filter(is_prior | (F.col("total") > MIN_USES))
        .withColumn("sizes", class_sizes)
        .withColumn("rate", F.expr("total / sizes.total"))
        .selectExpr("word", "total", "rate", contingency_sql)
        .withColumn("beyond_chance", 1 - F.try_divide(F.size("cells") - 1, chi_square))
        .filter(is_prior | (F.col("beyond_chance") > 0))
        .selectExpr("*", "inline(cells)")
        .withColumn(
            "cue", F.when(is_prior, F.expr("ln(seen / total)")).otherwise(log_odds)
        )
        .select("word", "label", "cue")
    )


def predict_labels(examples: DataFrame, key: str, model: DataFrame) -> DataFrame:
    """Return the most likely label per ``key`` as ``predicted``, with its ``confidence``."""
    word_weights = _explode_words(examples, key).groupBy(key, "word")
    word_weights = word_weights.agg(_fixed_point_sum(F.col("weight")).alias("weight"))
    softmax_denominator = (
        "aggregate(scores, 0D, (sum, rival) -> sum + exp(rival.score - best.score))"
    )
    return (
        skew_safe_join(word_weights, model, "word", how="inner")
        .groupBy(key, "label")
        .agg(_fixed_point_sum(F.expr("weight * cue")).alias("score"))
        .groupBy(key)
        .agg(F.expr("sort_array(collect_list(struct(score, label))) AS scores"))
        .withColumn("best", F.array_max("scores"))
        .selectExpr(
            key, "best.label AS predicted", f"1 / {softmax_denominator} AS confidence"
        )
    )
