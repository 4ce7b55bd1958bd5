"""Funder labels, spend totals and filtering by the reporting threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.ranges import bounded_sum
from hustings.operators.relational import skew_safe_join, with_global_row_number
from hustings.schemas import LABELS


def has_label() -> Column:
    """Return a predicate matching label rows with a non-null party or stance."""
    return F.coalesce(*LABELS).isNotNull()


def resolve_affiliations(labels: DataFrame) -> DataFrame:
    """Return one row per non-null funder with its maximum party and stance values.

    The two are aggregated independently, so they may come from different label rows.
    """
    named = labels.filter("funding_entity IS NOT NULL")
    return named.groupBy("funding_entity").agg(
        *(F.max(name).alias(name) for name in LABELS)
    )


def distinct_affiliations(labels: DataFrame) -> DataFrame:
    """Drop exact duplicate label rows. Conflicting rows are all kept."""
    return labels.select("funding_entity", *LABELS).distinct()


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Return each funder's resolved labels with source row counts and a conflict flag."""
    counts = (
        labels.filter("funding_entity IS NOT NULL")
        .groupBy("funding_entity", *LABELS)
        .count()
    )
    has_conflict = " OR ".join(
        f"min({name}) IS DISTINCT FROM max({name})" for name in LABELS
    )
    return counts.groupBy("funding_entity").agg(
        *(F.max(name).alias(name) for name in LABELS),
        F.sum("count").alias("label_rows"),
        F.count("*").alias("distinct_labels"),
        F.expr(has_conflict).alias("conflicting"),
    )


def attach_affiliations(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join party and stance on exact funder name, fanning out to each matching label row."""
    return skew_safe_join(
        df, labels.select("funding_entity", *LABELS), "funding_entity"
    )


def attach_labelled_affiliations(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply :func:`attach_affiliations`, ignoring label rows with neither a party nor a stance."""
    return attach_affiliations(df, labels.filter(has_label()))


def funder_spend(ads: DataFrame) -> DataFrame:
    """Sum upper bounds as ``spend`` per funder, including null, without currency conversion."""
    return ads.groupBy("funding_entity").agg(bounded_sum("spend_upper").alias("spend"))


def large_funders(ads: DataFrame, threshold: int) -> DataFrame:
    """Return the non-null funders whose spend exceeds the reporting threshold."""
    return funder_spend(ads.filter("funding_entity IS NOT NULL")).filter(
        F.col("spend") > threshold
    )


def keep_large_funders(ads: DataFrame, funders: DataFrame) -> DataFrame:
    """Join ads to ``funders``, keeping matched ads and ads with a null funder."""
    joined = skew_safe_join(
        ads, funders.withColumn("_listed", F.lit(True)), "funding_entity"
    )
    return joined.filter("_listed OR funding_entity IS NULL").drop("_listed")


def funder_worklist(ads: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each funder's spend and current labels. Duplicate labels do not inflate spend."""
    labelled = attach_affiliations(funder_spend(ads), resolve_affiliations(labels))
    return labelled.select("spend", "funding_entity", *LABELS)


def order_worklist(worklist: DataFrame) -> DataFrame:
    """Add ``line_no``, a row number ordered by ascending spend with nulls first."""
    return with_global_row_number(worklist, ["spend", "funding_entity"], "line_no")


def count_large_funders(ads: DataFrame, labels: DataFrame, threshold: int) -> DataFrame:
    """Return one row with four counts of funders above the threshold, including the null funder.

    ``plain_count`` is the true count and ``with_label_count`` its labelled subset. The other two
    show the effect of join fan-out when summing after joining all, or all non-empty, label rows.
    """
    label_counts = labels.groupBy("funding_entity").agg(
        F.count("*").alias("all_rows"), F.count_if(has_label()).alias("labelled_rows")
    )

    def exceeds_threshold(fanout: Column) -> Column:
        return (
            F.col("spend").cast("decimal(19)") * F.greatest(fanout, F.lit(1))
            > threshold
        )

    return (
        funder_spend(ads)
        .join(label_counts, "funding_entity", "left")
        .agg(
            F.count_if(exceeds_threshold(F.lit(1))).alias("plain_count"),
            F.count_if(exceeds_threshold(F.col("all_rows"))).alias("all_rows_count"),
            F.count_if(exceeds_threshold(F.col("labelled_rows"))).alias(
                "labelled_rows_count"
            ),
            F.count_if(
                exceeds_threshold(F.lit(1)) & (F.col("labelled_rows") > 0)
            ).alias("with_label_count"),
        )
    )


def count_large_labelled_funders(
    ads: DataFrame, labels: DataFrame, threshold: int, require_label: bool = False
) -> DataFrame:
    """Return a one-row count of funders above the threshold, summing spend once per label row.

    Funders with no party or stance have their spend counted once, or are excluded if
    ``require_label`` is true.
    """
    joined = attach_labelled_affiliations(funder_spend(ads), labels)
    if require_label:
        joined = joined.filter(has_label())
    totals = joined.groupBy("funding_entity").agg(bounded_sum("spend").alias("spend"))
    return totals.agg(F.count_if(F.col("spend") > threshold).alias("funder_count"))
