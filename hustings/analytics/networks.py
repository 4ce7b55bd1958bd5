"""Graph analytics on funders connected by the pages they advertise through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.ranges import as_bigint, exact_sum, sum_or_zero
from hustings.operators.funders import resolve_affiliations
from hustings.operators.graph import connected_components
from hustings.operators.relational import skew_safe_join
from hustings.operators.shortest_paths import nearest_sources
from hustings.sources.scratch import Scratch


def _funder_pages(ads: DataFrame, scratch: Scratch) -> DataFrame:
    """Aggregate ad count and spend by named funder (``node``) and page (``hub``, nullable)."""
    disclosed = ads.filter("funding_entity IS NOT NULL")
    grouped = disclosed.groupBy(
        F.col("funding_entity").alias("node"), F.col("page_id").alias("hub")
    )
    totals = grouped.agg(
        F.count("*").alias("ads"), exact_sum("spend_upper").alias("spend")
    )
    return scratch.keep(totals)


def funder_page_networks(ads: DataFrame) -> DataFrame:
    """Return each named funder's connected component in the funder-page graph, with its totals."""
    scratch = Scratch(ads.sparkSession, "networks")
    edges = _funder_pages(ads, scratch)
    components = connected_components(edges.select("node", "hub").dropna(), scratch)
    network_id = F.coalesce("component", "node")
    network_edges = skew_safe_join(edges, components, "node").withColumn(
        "network", network_id
    )
    network_totals = network_edges.groupBy("network").agg(
        F.count_distinct("node").alias("network_funders"),
        F.count_distinct("hub").alias("network_pages"),
        F.sum("ads").alias("network_ads"),
        as_bigint(sum_or_zero("spend")).alias("network_spend"),
    )
    members = network_edges.selectExpr("node AS funding_entity", "network").distinct()
    return skew_safe_join(members, network_totals, "network")


def propagate_affiliations(ads: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each named funder the party of the nearest labelled funder, by shared-page hops."""
    scratch = Scratch(ads.sparkSession, "propagation")
    edges = _funder_pages(ads, scratch)
    parties = resolve_affiliations(labels).filter("affiliation_party IS NOT NULL")
    parties = parties.selectExpr("funding_entity AS source", "affiliation_party")
    sources = parties.selectExpr("source AS node", "source", "0 AS hops")
    reachable = nearest_sources(edges.select("node", "hub").dropna(), sources, scratch)
    funders = (
        edges.select("node")
        .distinct()
        .join(sources.unionByName(reachable), "node", "left")
    )
    return skew_safe_join(funders, parties, "source").selectExpr(
        "node AS funding_entity", "affiliation_party", "source AS source_funder", "hops"
    )
