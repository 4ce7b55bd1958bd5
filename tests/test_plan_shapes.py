"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.jobs.reports import creative_totals
from hustings.operators.facts import daily_facts
from hustings.plans import creatives, funders, ingestion, reporting, spend, steps
from hustings.plans.inputs import RULES, Inputs
from tests.comparison import physical_plan
from tests.rows import settings


def get_shuffle_exchanges(df: DataFrame) -> list[str]:
    """Return the input columns and partitioning keys of each shuffle in the physical plan."""
    return re.findall(r"\) Exchange\n(Input .*\nArguments: .*)", physical_plan(df))


@pytest.mark.parametrize(
    "query",
    [
        reporting.daily_totals,
        reporting.daily_facts_carried_rates,
        reporting.day_calendar,
        reporting.spend_reconciliation,
        ingestion.classify_changes,
        ingestion.guarded_ad_activity,
        funders.suggest_labels_by_name,
        spend.party_daily_trend,
    ],
)
def test_queries_use_only_equi_joins_and_no_python_udfs(spark, awkward_dir, query):
    plan = physical_plan(query(spark, awkward_dir))
    assert not [
        name for name in ("NestedLoop", "Cartesian", "Python", "Pandas") if name in plan
    ]


def test_daily_totals_prunes_ad_text_column(spark, awkward_dir):
    assert "creative_body" not in physical_plan(
        reporting.daily_totals(spark, awkward_dir)
    )


def test_ad_text_is_not_shuffled_by_funder_when_broadcast_is_disabled(
    spark, awkward_dir
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for result in (
            creative_totals(Inputs(spark, awkward_dir).report_inputs(), RULES),
            creatives.party_top_creatives(spark, awkward_dir),
            creatives.party_distinctive_words(spark, awkward_dir),
            creatives.creative_sentiment(spark, awkward_dir),
        ):
            exchanges = [
                node
                for node in get_shuffle_exchanges(result)
                if "funding_entity" in node
            ]
            assert exchanges and not [
                node for node in exchanges if "creative_body" in node
            ]


def test_sightings_are_not_shuffled(spark, awkward_dir):
    exchanges = get_shuffle_exchanges(ingestion.parse_ad_sightings(spark, awkward_dir))
    assert exchanges and not [node for node in exchanges if "list_pos" in node]


def test_uploaded_filter_is_pushed_down_to_scan(spark, awkward_dir):
    assert "EqualTo(uploaded," in physical_plan(steps.pending_rows(spark, awkward_dir))


def test_json_is_parsed_once_with_pruned_schema(spark, awkward_dir):
    plan = physical_plan(ingestion.select_scope(spark, awkward_dir))
    assert plan.count("from_json(") == 1
    assert "ad_creative_body" not in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir):
    assert ", 10, Partial" in physical_plan(
        creatives.party_top_creatives(spark, awkward_dir)
    )


def test_aqe_splits_skewed_funder_partition_when_broadcast_is_disabled(
    spark, sample_dirs
):
    inputs = Inputs(spark, str(sample_dirs / "sf0.1"))
    skewed_funder = F.expr("IF(id % 3 = 0, 'Giant', funding_entity)")
    ads = inputs.ads.withColumn("funding_entity", skewed_funder).repartition(8)
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, skew_conf):
        facts = daily_facts(ads, inputs.rates.limit(0), inputs.labels, RULES)
        facts.toArrow()
        assert "skew=true" in physical_plan(facts)
