"""Parse the manually edited CSV file that labels funders with a party and a stance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.config import PARTIES, STANCES
from hustings.functions.parsing import blank_to_null, csv_fields, evaluated_once
from hustings.schemas import LABELLED_FUNDER

# Fields are mapped by position. Header names and any extra fields are ignored.
SHEET_FIELDS = ("spend", "funding_entity", "affiliation_party", "affiliation_brexit")


def parse_label_sheet(sheet: DataFrame) -> DataFrame:
    """Parse each record after the header into its funder, labels and any rejection ``reason``."""
    header_line_no = sheet.agg(F.min("line_no")).scalar()
    fields = F.col("fields")
    reason = (
        F.when(fields.isNull(), "broken_quoting")
        .when(F.size(fields) < len(SHEET_FIELDS), "too_few_fields")
        .when(~F.col("affiliation_party").isin(*PARTIES), "bad_party")
        .when(~F.col("affiliation_brexit").isin(*STANCES), "bad_stance")
    )
    typed_columns = {
        name: blank_to_null(F.get(fields, SHEET_FIELDS.index(name))).cast(sql_type)
        for name, sql_type in LABELLED_FUNDER.items()
    }
    return (
        sheet.filter(F.col("line_no") > header_line_no)
        .withColumn("fields", evaluated_once(csv_fields(F.col("line"))))
        .withColumns(typed_columns)
        .withColumn("reason", reason)
        .drop("fields")
    )


def read_affiliations(sheet: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return the sheet's valid records, with ``date_added`` set to the load timestamp."""
    return (
        parse_label_sheet(sheet)
        .filter("reason IS NULL")
        .select("line_no", *LABELLED_FUNDER, F.lit(loaded_at).alias("date_added"))
    )


def select_rejected_lines(sheet: DataFrame) -> DataFrame:
    """Return the sheet's invalid records with their rejection reasons."""
    return (
        parse_label_sheet(sheet)
        .filter("reason IS NOT NULL")
        .select("line_no", "line", "reason")
    )


def is_readable(sheet: DataFrame) -> bool:
    """Return whether the sheet has a valid record or contains only a well-formed header."""
    if not parse_label_sheet(sheet).filter("reason IS NULL").isEmpty():
        return True
    has_all_fields = sheet.select(
        F.size(csv_fields(F.col("line"))) >= len(SHEET_FIELDS)
    )
    return [row[0] for row in has_all_fields.take(2)] == [True]
