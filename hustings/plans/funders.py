"""Queries about funders, their labels and the pages that they advertise through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings import schemas
from hustings.analytics import funders, networks
from hustings.analytics.reconciliation import label_changes
from hustings.config import ReportRules
from hustings.jobs.dimensions import export_worklist, import_labels
from hustings.models import affiliation
from hustings.operators import funders as funder_operators
from hustings.plans.inputs import RULES, Inputs, new_warehouse, now
from hustings.sources.archive import read_sightings
from hustings.sources.label_sheet import read_affiliations


def export_funder_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelling CSV and return each funder's spend and labels, numbered to match."""
    inputs = Inputs(spark, data_dir)
    return export_worklist(inputs.warehouse(schemas.ADS, schemas.FUNDER_AFFILIATIONS))


def import_funder_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the label table with the valid rows of the hand-edited sheet and return it."""
    labels = import_labels(
        new_warehouse(spark), Inputs(spark, data_dir).label_sheet, now()
    )
    return labels.select("line_no", *schemas.LABELLED_FUNDER)


def label_sheet_changes(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return the funders that importing the sheet would relabel, and the spend affected."""
    inputs = Inputs(spark, data_dir)
    proposed_labels = read_affiliations(inputs.label_sheet, now())
    return label_changes(inputs.labels, proposed_labels, inputs.facts(rules))


def resolve_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve one party and stance per labelled funder, flagging conflicting label rows."""
    return funder_operators.label_conflicts(Inputs(spark, data_dir).labels)


def large_funders(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Profile each funder above the reporting threshold, including whether it has a label."""
    inputs = Inputs(spark, data_dir)
    return funders.large_funder_profiles(
        inputs.ads, inputs.labels, rules.funder_threshold
    )


def count_large_funders(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Count funders above the threshold and show how duplicate labels would inflate the count."""
    inputs = Inputs(spark, data_dir)
    return funder_operators.count_large_funders(
        inputs.ads, inputs.labels, rules.funder_threshold
    )


def funder_name_variants(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Find funders that appear under multiple spellings of the same name."""
    return funders.funder_name_variants(
        Inputs(spark, data_dir).ads, rules.funder_threshold
    )


def suggest_labels_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest labels for unlabelled funders by fuzzy matching their names to labelled ones."""
    inputs = Inputs(spark, data_dir)
    return funders.suggest_labels_by_name(inputs.ads, inputs.labels)


def attribute_undisclosed_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely funder of each ad that declares none from the other ads on its page."""
    inputs = Inputs(spark, data_dir)
    return funders.attribute_undisclosed_ads(inputs.ads, inputs.labels)


def funder_campaign_bursts(
    spark: SparkSession, data_dir: str, rules: ReportRules = RULES
) -> DataFrame:
    """Return each funder's continuous campaigns and their peak day by number of running ads."""
    return funders.funder_campaign_bursts(Inputs(spark, data_dir).ads, rules.as_of)


def page_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of pages that have advertised under more than one name or funder."""
    inputs = Inputs(spark, data_dir)
    identity_fields = ("page_id", "page_name", "funding_entity")
    sightings = read_sightings(inputs.pages, identity_fields, keep_copies=True)
    return funders.page_identity_history(inputs.ads, sightings)


def funder_page_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group funders into networks connected by shared pages."""
    return networks.funder_page_networks(Inputs(spark, data_dir).ads)


def propagate_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a party for each funder from the nearest labelled funder in the shared-page graph."""
    inputs = Inputs(spark, data_dir)
    return networks.propagate_affiliations(inputs.ads, inputs.labels)


def predict_funder_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each funder's party with a model trained on the text of labelled funders' ads."""
    inputs = Inputs(spark, data_dir)
    return affiliation.predict_funder_party(
        new_warehouse(spark), inputs.ads, inputs.labels
    )
