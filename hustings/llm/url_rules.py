"""Match URLs against hierarchical host and path rules using a sort-merge range join.

A rule's key is its host with the labels reversed, followed by its path. It is a prefix of the key of
every matching URL, so the matches form an interval of the sort order, and any two rule intervals are
nested or disjoint. Rules and URLs are range-partitioned, sorted together and scanned once. Neither
side is broadcast or held in memory, so there may be as many rules as URLs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.placement import range_bounds, range_index
from hustings.llm.words import ascii_lower
from hustings.operators.relational import get_shuffle_partitions, union_by_name

VERDICTS = ("allow", "block")

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the lowercase host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host``, ``path``, matched ``rule`` and ``verdict``.

    A rule has a ``host``, a ``path`` and a ``verdict`` (allow or block). It matches URLs on its host
    or any subdomain whose path starts with the rule's path. The longest rule (host plus path) takes
    precedence; ties go to the longer host and then to block. If no rule matches, ``rule`` is null
    and the verdict is ``default``.

    A null or empty rule host or path is a wildcard. Rules with an unknown verdict or with invalid
    host or path characters are ignored. A null URL has an empty host and path. Pages are deduplicated
    by id and URL, null ids are treated as ordinary values, and other columns are ignored. URLs are
    never truncated. Empty ``pages`` returns no rows; empty ``rules`` gives every page the default.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    intervals_df = _build_rule_intervals(rules)
    depths = sorted(
        row.depth for row in intervals_df.select("depth").distinct().collect()
    )
    events_df = union_by_name(
        intervals_df.drop("depth"), _build_lookup_keys(pages, depths or [0])
    )
    rows_per_partition = max(
        events_df.count() / get_shuffle_partitions(pages.sparkSession), 1
    )
    bounds = range_bounds(
        events_df.selectExpr("key", "1 AS weight"), rows_per_partition
    )
    # Replicate each rule to every partition its interval overlaps. 0xFF never occurs in UTF-8.
    upper_key = F.expr("IF(decision IS NULL, key, concat(key, CAST(X'FF' AS STRING)))")
    partition_ids = F.sequence(
        range_index(F.col("key"), bounds), range_index(upper_key, bounds)
    )
    sorted_df = (
        events_df.withColumn("range", F.explode(partition_ids))
        .repartitionById(len(bounds) + 1, F.col("range"))
        .sortWithinPartitions("key", "decision")
        .select(F.col("key").cast("binary"), "page_id", "url", "decision")
    )
    matches_df = sorted_df.mapInArrow(_sweep, sorted_df.drop("key").schema)
    best_match_df = matches_df.groupBy("page_id", "url").agg(
        F.max("decision").alias("decision")
    )
    return best_match_df.select(
        "page_id",
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        "decision.rule",
        F.coalesce("decision.verdict", F.lit(default)).alias("verdict"),
    )


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each valid rule's ``key``, host ``depth`` in labels and sortable ``decision`` struct."""
    host = ascii_lower(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    decision = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    is_valid = (
        F.col("verdict").isin(*VERDICTS) & ~host.rlike("[/?#]") & ~path.rlike("[?#]")
    )
    labels = _reversed_labels(host)
    intervals_df = rules.filter(is_valid).select(
        _key(labels, path).alias("key"),
        F.when(host == "", 0).otherwise(F.size(labels)).alias("depth"),
        decision.alias("decision"),
    )
    return intervals_df.distinct()


def _build_lookup_keys(pages: DataFrame, depths: list[int]) -> DataFrame:
    """Build lookup keys for each URL's host and parent domains, at the depths used by the rules.

    Keys are salted with a hash of the page id, after a separator that no rule can contain, so
    duplicates of a hot URL can spread across partitions.
    """
    parsed_df = pages.select(
        "page_id",
        "url",
        _reversed_labels(extract_host(F.col("url"))).alias("labels"),
        F.concat(
            extract_path(F.col("url")), F.lit("?"), F.hex(F.hash("page_id"))
        ).alias("salted"),
    )
    host_depths = F.array_distinct(
        F.transform(F.lit(depths), lambda n: F.least(n, F.size("labels")))
    )
    keys = F.transform(
        host_depths, lambda depth: _key(F.slice("labels", 1, depth), F.col("salted"))
    )
    return parsed_df.select(F.explode(keys).alias("key"), "page_id", "url")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each URL key the decision of its longest-prefix match, using a stack of active rules."""
    stack: list[tuple[bytes, dict]] = []
    for batch in batches:
        decisions = []
        for key, decision in zip(
            batch["key"].to_pylist(), batch["decision"].to_pylist()
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if decision:
                stack.append((key, decision))
            else:
                decisions.append(stack[-1][1] if stack else None)
        urls = batch.select(["page_id", "url"]).filter(batch["decision"].is_null())
        yield urls.append_column(
            "decision", pa.array(decisions, batch["decision"].type)
        )
