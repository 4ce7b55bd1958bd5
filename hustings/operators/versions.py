"""Ad version history (SCD Type 2) and delivery time changes that do not trigger an update."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.operators.changes import (
    RESPONSES_PER_BLOCK,
    arrival_block,
    filter_new_or_changed,
    classify_changes,
    attach_sighting_content,
)
from hustings.operators.relational import union_by_name
from hustings.schemas import AD_VERSIONS
from hustings.sources.archive import ARRIVAL_ORDER


def number_versions(
    versions: DataFrame, responses_per_block: int = RESPONSES_PER_BLOCK
) -> DataFrame:
    """Add ``version_no`` and ``superseded_at``, the ``captured_at`` of the ad's next version.

    An ad that alternates between values can have very many versions. To limit skew, versions are
    numbered within blocks, and the per-ad window sorts only one summary row per block.
    ``versions`` is read twice.
    """
    versions_with_block = versions.withColumn(
        "_block", arrival_block(responses_per_block)
    )
    ad_window = Window.partitionBy("id").orderBy("_block")
    block_summaries = (
        versions_with_block.groupBy("id", "_block")
        .agg(
            F.count("*").alias("size"),
            F.min_by("captured_at", F.struct(*ARRIVAL_ORDER)).alias("opened_at"),
        )
        .select(
            "id",
            "_block",
            (F.sum("size").over(ad_window) - F.col("size")).alias("_earlier"),
            F.lead("opened_at").over(ad_window).alias("_next_block_at"),
        )
    )
    block_window = Window.partitionBy("id", "_block").orderBy(*ARRIVAL_ORDER)
    version_columns = {
        "version_no": (F.col("_earlier") + F.row_number().over(block_window)).cast(
            "int"
        ),
        "superseded_at": F.coalesce(
            F.lead("captured_at").over(block_window), "_next_block_at"
        ),
    }
    return (
        versions_with_block.join(block_summaries, ["id", "_block"])
        .withColumns(version_columns)
        .drop("_block", "_earlier", "_next_block_at")
    )


def version_timeline(stored: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return the capture times of each ad's stored and later versions, without their content.

    A stored version has null arrival order columns, so it sorts first.
    """
    changes = filter_new_or_changed(classify_changes(sightings, stored))
    return union_by_name(
        changes.select("id", *ARRIVAL_ORDER, "captured_at", "changed_fields"),
        stored.selectExpr("id", "capture_date_time AS captured_at"),
    )


def version_history(
    timeline: DataFrame, stored: DataFrame, sightings: DataFrame
) -> DataFrame:
    """Add the version number, validity period and content to each :func:`version_timeline` row."""
    validity_columns = {
        "valid_from": F.col("captured_at"),
        "valid_to": F.col("superseded_at"),
        "is_current": F.col("superseded_at").isNull(),
    }
    periods = number_versions(timeline).withColumns(validity_columns)
    metadata_columns = ("version_no", "changed_fields", *validity_columns)
    return union_by_name(
        stored.join(
            periods.filter("response_id IS NULL").select("id", *metadata_columns), "id"
        ),
        attach_sighting_content(periods, sightings, *metadata_columns),
    ).select(*AD_VERSIONS.columns)


def ignored_time_changes(sightings: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ads whose start or stop time after the merge differs from their latest sighting."""
    arrival_order = F.struct(*ARRIVAL_ORDER)
    times = F.expr("struct(delivery_start_time AS start, delivery_stop_time AS stop)")
    latest = (
        classify_changes(sightings, stored)
        .groupBy("id")
        .agg(
            F.max("batch_id").alias("seen_batch_id"),
            F.max_by(times, arrival_order).alias("seen"),
            F.max_by(
                times, F.when(F.col("status") != "unchanged", arrival_order)
            ).alias("replaced"),
        )
    )
    return (
        latest.join(stored.select("id", times.alias("kept")), "id", "left")
        .withColumn("stored", F.coalesce("replaced", "kept"))
        .filter("stored != seen")
        .selectExpr(
            "id",
            "seen_batch_id",
            "stored.start AS stored_start",
            "seen.start AS seen_start",
            "stored.stop AS stored_stop",
            "seen.stop AS seen_stop",
        )
    )
