"""Publishing rows from the store and reconciling it with its published copy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.dates import to_day
from hustings.functions.text import text_digest
from hustings.operators.relational import last_per_key, skew_safe_join, union_by_name
from hustings.schemas import AD_CONTENT, CREATIVE


def pending_rows(rows: DataFrame) -> DataFrame:
    """Return the unpublished rows of a store table, without the ``uploaded`` flag."""
    return rows.filter("NOT uploaded").drop("uploaded")


def mark_published(rows: DataFrame) -> DataFrame:
    """Mark every row of a store table as ``uploaded``."""
    return rows.withColumn("uploaded", F.lit(True))


def publishable_affiliations(labels: DataFrame) -> DataFrame:
    """Return the label rows with a non-null funder, without their load metadata."""
    funder_labels = labels.filter("funding_entity IS NOT NULL")
    return funder_labels.select(
        "funding_entity", "affiliation_party", "affiliation_brexit"
    )


def drop_superseded(ads: DataFrame) -> DataFrame:
    """Deduplicate ads, keeping the row from each ad's latest poll regardless of its age."""
    return last_per_key(ads, ["id"], ["batch_id"])


def published_as_of(published: DataFrame, polls: DataFrame, day: date) -> DataFrame:
    """Return each ad's latest published row, ignoring rows captured or polled after ``day``."""
    later_polls = polls.filter(to_day("start_time") > F.lit(day)).selectExpr(
        "id AS batch_id"
    )
    captured = published.filter(to_day("capture_date_time") <= F.lit(day))
    return drop_superseded(
        skew_safe_join(captured, later_polls, "batch_id", how="left_anti")
    )


def drop_superseded_among(ads: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Apply :func:`drop_superseded` only to ``duplicate_ids``, so other ads skip its shuffle."""
    latest = drop_superseded(skew_safe_join(ads, duplicate_ids, "id", how="left_semi"))
    return skew_safe_join(ads, duplicate_ids, "id", how="left_anti").unionByName(latest)


def pending_revisions(state: DataFrame, published_through: int) -> DataFrame:
    """Return the state of ads that are pending or were restated after commit ``published_through``.

    Replaying polls can revert an ad to a row already marked as uploaded. If the store never sent
    that row, whatever it has sent since is ``withdrawn``. A store's initial rows get revision 0,
    and version 0 to distinguish them from the published table's initial rows.
    """
    pending = state.filter(~F.col("uploaded") | (F.col("revision") > published_through))
    flagged = pending.withColumn("withdrawn", F.expr("uploaded AND sent IS NOT TRUE"))
    return flagged.fillna(0, ["version", "revision"]).drop("uploaded", "sent")


def merge_revisions(published: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the published state, returning one row per ad.

    There are two candidates per ad: this store's row with the latest ``revision``, regardless of
    poll, and the most recently polled row without a revision. The one from the later poll is kept,
    with ties going to the store. The result therefore depends only on the store's final row, not
    on its earlier uploads.
    """
    state_struct = "struct(batch_id, version, active, became_inactive)"
    revision_struct = (
        f"struct(revision, is_sent, IF(withdrawn, NULL, {state_struct}) AS copy)"
    )
    existing = published.selectExpr("*", "false AS is_sent", "false AS withdrawn")
    return (
        union_by_name(existing, updates.withColumn("is_sent", F.lit(True)))
        .groupBy("id")
        .agg(
            F.expr(
                f"max({revision_struct}) FILTER (WHERE revision IS NOT NULL) AS own"
            ),
            F.expr(f"max(IF(revision IS NULL, {state_struct}, displaced)) AS other"),
        )
        .filter("own.copy IS NOT NULL OR other IS NOT NULL")
        .selectExpr(
            "id",
            "other IS NULL OR own.copy.batch_id >= other.batch_id AS own_wins",
            "IF(own_wins, own.copy, other) AS copy",
            "IF(own_wins, own.revision, NULL) AS revision",
            "IF(own_wins, other, NULL) AS displaced",
        )
        .select("id", "copy.*", "revision", "displaced")
    )


def merge_uploads(published: DataFrame, uploads: DataFrame) -> DataFrame:
    """Upsert ``uploads``, keeping each ad's row from the latest poll. Ties go to the upload."""
    combined = published.withColumn("_upload", F.lit(False)).unionByName(
        uploads.withColumn("_upload", F.lit(True))
    )
    return last_per_key(combined, ["id"], ["batch_id", "_upload"]).drop("_upload")


def publish_drift(ads: DataFrame, published: DataFrame) -> DataFrame:
    """Return ads that differ between the store and its published copy, classified by ``state``."""
    non_text_columns = (
        name for name in (*AD_CONTENT, "capture_date_time") if name not in CREATIVE
    )
    comparison_columns = (
        "id",
        "batch_id",
        F.struct("active", "became_inactive").alias("activity"),
        F.struct(*non_text_columns, text_digest(*CREATIVE)).alias("content"),
    )
    source = ads.select(*comparison_columns, "uploaded").alias("stored")
    target = drop_superseded(published.select(*comparison_columns)).alias("sent")
    state_expr = """
        CASE
            WHEN sent.batch_id IS NULL THEN 'unpublished'
            WHEN stored.batch_id IS NULL THEN 'unknown'
            WHEN stored.content != sent.content THEN 'content'
            WHEN stored.activity != sent.activity THEN 'activity'
            WHEN stored.batch_id != sent.batch_id THEN 'batch_only'
        END AS state
    """
    return (
        source.join(target, "id", "full")
        .selectExpr(
            "id",
            state_expr,
            "stored.batch_id AS stored_batch_id",
            "sent.batch_id AS published_batch_id",
            "uploaded",
        )
        .filter("state IS NOT NULL")
    )
