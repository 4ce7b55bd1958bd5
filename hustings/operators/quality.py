"""Data-quality checks. Each returns the failing rows; :func:`require_no_violations` enforces it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.config import PARTIES, STANCES
from hustings.operators.relational import skew_safe_join, union_by_name
from hustings.schemas import PUBLISHED_AFFILIATIONS, RULE_VIOLATIONS, Table

LABEL_DOMAINS = {"affiliation_party": PARTIES, "affiliation_brexit": STANCES}

STORE_RULES = (
    "repeated_id",
    "orphan_region",
    "orphan_demographic",
    "bounds_reversed",
    "stop_before_start",
    "missing_funder",
    "bad_party",
    "bad_stance",
)

_MAX_ERROR_EXAMPLES = 3


class DataQualityError(ValueError):
    """Raised when the input violates a rule that a job depends on, before anything is written."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise :class:`DataQualityError` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def _count_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*key).agg(F.count("*").alias("copies"))


def duplicate_keys(df: DataFrame, *key: str) -> DataFrame:
    """Return the duplicate keys, with their row count in ``copies``."""
    return _count_by_key(df, key).filter("copies > 1")


def key_multiplicity(df: DataFrame, *key: str) -> DataFrame:
    """Return a histogram of rows per key: the ``key_count`` for each value of ``copies``."""
    return _count_by_key(df, key).groupBy("copies").agg(F.count("*").alias("key_count"))


def check_unique(df: DataFrame, *key: str) -> DataFrame:
    """Return all rows with a duplicate key."""
    return skew_safe_join(df, duplicate_keys(df, *key), *key, how="left_semi")


def check_domains(
    df: DataFrame, allowed: Mapping[str, Sequence[str]] = LABEL_DOMAINS
) -> DataFrame:
    """Return the rows with a value outside its column's allowed values. Nulls pass."""
    return df.filter(
        reduce(or_, (~F.col(name).isin(*values) for name, values in allowed.items()))
    )


def check_required(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows with a null in any of the table's required columns."""
    return df.filter(
        " OR ".join(f"{name} IS NULL" for name in table.required) or "false"
    )


def find_missing_values(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return ``table_name`` and the required columns as JSON for each row with a null in one."""
    violations = (
        check_required(df, table).select(
            F.lit(table.name).alias("table_name"),
            F.to_json(F.struct(*table.required), {"ignoreNullFields": "false"}).alias(
                "row"
            ),
        )
        for table, df in tables.items()
    )
    return union_by_name(*violations)


def require_non_null(tables: Mapping[Table, DataFrame]) -> None:
    """Raise :class:`DataQualityError` if a column required by its target table contains nulls."""
    require_no_violations(find_missing_values(tables), "required values are missing")


def check_references(details: DataFrame, ads: DataFrame) -> DataFrame:
    """Return the orphaned detail rows, whose non-null ``ad_id`` matches no ad."""
    ad_ids = ads.selectExpr("id AS ad_id")
    return details.filter("ad_id IS NOT NULL").join(ad_ids, "ad_id", "left_anti")


def find_schema_mismatches(df: DataFrame, table: Table) -> list[str]:
    """Return a message for each declared column that is mistyped, or missing and not optional."""
    actual_types = dict(df.dtypes)
    return [
        f"{name} is {actual_types.get(name, 'missing')}, expected {sql_type}"
        for name, sql_type in table.columns.items()
        if actual_types.get(name, sql_type if name in table.optional else None)
        != sql_type
    ]


def find_store_violations(
    ads: DataFrame,
    published: DataFrame,
    regions: DataFrame,
    demographics: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Return one row per rule in :data:`STORE_RULES` and ad or funder that violates it."""

    def find_orphans(details: DataFrame) -> DataFrame:
        return check_references(_count_by_key(details, ["ad_id"]), ads)

    def find_ad_ids(condition: str) -> DataFrame:
        return ads.filter(condition).selectExpr("id AS ad_id")

    def find_funders_with_invalid_label(label: str) -> DataFrame:
        return check_domains(labels, {label: LABEL_DOMAINS[label]}).select(
            "funding_entity"
        )

    violations = {
        "repeated_id": duplicate_keys(published.selectExpr("id AS ad_id"), "ad_id"),
        "orphan_region": find_orphans(regions),
        "orphan_demographic": find_orphans(demographics),
        "bounds_reversed": find_ad_ids(
            "spend_lower > spend_upper OR impressions_lower > impressions_upper"
        ),
        "stop_before_start": find_ad_ids("delivery_stop_time < delivery_start_time"),
        "missing_funder": check_required(labels, PUBLISHED_AFFILIATIONS).select(
            "funding_entity"
        ),
        "bad_party": find_funders_with_invalid_label("affiliation_party"),
        "bad_stance": find_funders_with_invalid_label("affiliation_brexit"),
    }
    return (
        union_by_name(
            *(violations[rule].withColumn("rule", F.lit(rule)) for rule in STORE_RULES)
        )
        .groupBy(*RULE_VIOLATIONS.key)
        .agg(F.expr("sum(coalesce(copies, 1)) AS row_count"))
    )
