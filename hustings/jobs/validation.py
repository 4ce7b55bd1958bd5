"""Validate the store's tables before they are used in reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from hustings import schemas
from hustings.operators.quality import (
    STORE_RULES,
    DataQualityError,
    duplicate_keys,
    key_multiplicity,
    find_missing_values,
    find_schema_mismatches,
    find_store_violations,
)
from hustings.sources.tables import TableFolder
from hustings.sources.warehouse import Warehouse, overwrite_table

logger = logging.getLogger(__name__)

VALIDATED_TABLES = (
    schemas.ADS,
    schemas.PUBLISHED_ADS,
    schemas.AD_REGIONS,
    schemas.AD_DEMOGRAPHICS,
    schemas.FUNDER_AFFILIATIONS,
)

# Key of the warehouse mark that stores each rule's pass/fail result from the latest validation.
RULES_PASSED = "validation"


def validate_store(warehouse: Warehouse, store: TableFolder) -> DataFrame:
    """Validate :data:`VALIDATED_TABLES`, record each rule's result, and return the violations.

    Raises :class:`DataQualityError` on a schema mismatch, since the rules cannot be evaluated.
    """
    tables = {table: store.read_as_found(table) for table in VALIDATED_TABLES}
    schema_errors = [
        f"{table.name}.{mismatch}"
        for table, df in tables.items()
        for mismatch in find_schema_mismatches(df, table)
    ]
    if schema_errors:
        raise DataQualityError("; ".join(schema_errors))
    with warehouse.transaction() as txn:
        violations = find_store_violations(*tables.values())
        txn.overwrite(schemas.RULE_VIOLATIONS, violations)
        incomplete_tables = _distinct_values(find_missing_values(tables), "table_name")
        failed_rules = _distinct_values(txn.read(schemas.RULE_VIOLATIONS), "rule")
        results = {
            f"{table.name}_complete": table.name not in incomplete_tables
            for table in tables
        }
        results |= {rule: rule not in failed_rules for rule in STORE_RULES}
        txn.set_mark(RULES_PASSED, results)
    for rule, passed in results.items():
        logger.info("%s: %s", rule, "pass" if passed else "fail")
    return warehouse.read(schemas.RULE_VIOLATIONS)


def check_published_ids(warehouse: Warehouse, published: DataFrame) -> DataFrame:
    """Write duplicate ids to the warehouse and return the number of ids per occurrence count."""
    overwrite_table(warehouse, schemas.REPEATED_IDS, duplicate_keys(published, "id"))
    return key_multiplicity(published, "id").selectExpr(
        "copies", "key_count AS id_count", "copies > 1 AS blocks_refresh"
    )


def _distinct_values(df: DataFrame, column: str) -> set[str]:
    """Collect the distinct values of a low-cardinality column, such as rule or table names."""
    return {row[column] for row in df.select(column).distinct().collect()}
