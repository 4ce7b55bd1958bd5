"""Change data capture: detect sightings that change an ad and apply them to the stored tables.

Sightings are ordered and compared using a 64-bit hash per field, which avoids shuffling their
text and array columns. Only the selected sightings are joined back to their full content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.operators.relational import last_per_key, union_by_name, with_lag_columns
from hustings.schemas import AD_CONTENT, BOUNDS, CREATIVE
from hustings.sources.archive import ARRIVAL_ORDER, SIGHTING_KEY, deduplicate_sightings

# A change in any of these fields creates a new version of an ad. Timestamps are excluded.
COMPARED_FIELDS = (
    *CREATIVE,
    "currency",
    "snapshot_url",
    "page_id",
    "page_name",
    "funding_entity",
    *BOUNDS,
    "regions",
    "demographics",
)

# Maps each audience distribution column to the dimension fields of its entries.
DISTRIBUTIONS = {"regions": ("region",), "demographics": ("age", "gender")}

VERSION_COLUMNS = (*AD_CONTENT, *DISTRIBUTIONS)

RESPONSES_PER_BLOCK = 16_384


def arrival_block(responses_per_block: int = RESPONSES_PER_BLOCK) -> Column:
    """Bucket the arrival order into contiguous blocks to reduce skew from frequently seen ads."""
    return F.expr(f"struct(batch_id, response_id div {responses_per_block} AS stretch)")


def stored_versions(
    ads: DataFrame, regions: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Reshape stored ads to match sightings, collecting their audience rows into arrays.

    Each array is bounded by its size in the source archive entry. The other compared fields are
    hashed before the joins, so that a comparison does not shuffle text columns.
    """
    audiences = _collect_audiences(regions, demographics).drop("audience_polls")
    return with_content_hashes(ads).join(audiences, "id", "left")


def stored_digests(
    ads: DataFrame, regions: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Return the ``batch_id``, version ``digest`` and ``audience_polls`` for each ``id``.

    Orphaned audience rows yield a null digest. They are included because they must be deleted if
    their ad is later inserted.
    """
    hashed = with_content_hashes(ads).withColumn("is_stored", F.lit(True))
    versions = hashed.join(_collect_audiences(regions, demographics), "id", "full")
    return with_fingerprint(versions).selectExpr(
        "id",
        "coalesce(batch_id, array_max(audience_polls)) AS batch_id",
        "IF(is_stored, digest, NULL) AS digest",
        "audience_polls",
    )


def _collect_audiences(regions: DataFrame, demographics: DataFrame) -> DataFrame:
    """Collect both audience arrays (null if empty) and their source poll ids for each ``id``."""
    entry_dfs, array_exprs = [], []
    for name, df in (("regions", regions), ("demographics", demographics)):
        entry = F.struct(
            "list_pos", F.struct(*DISTRIBUTIONS[name], "percentage").alias("share")
        )
        entry_dfs.append(
            df.select(F.col("ad_id").alias("id"), "batch_id", entry.alias(name))
        )
        sorted_shares = F.sort_array(F.collect_list(name))["share"]
        array_exprs.append(
            F.when(F.size(F.collect_list(name)) > 0, sorted_shares).alias(name)
        )
    poll_ids = F.collect_set("batch_id").alias("audience_polls")
    return union_by_name(*entry_dfs).groupBy("id").agg(*array_exprs, poll_ids)


def distribution_changed(old: Column, new: Column) -> Column:
    """Check whether two audience arrays differ in content or order, treating null as empty."""
    return F.coalesce(old, F.array()) != F.coalesce(new, F.array())


def with_field_hashes(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add any missing ``<field>_hash`` columns, which are sufficient for change detection.

    Fields are hashed separately because a combined hash skips nulls, so it would miss a value
    moving to an adjacent null field.
    """
    existing_columns = set(df.columns)
    unhashed_fields = (
        name for name in fields if f"{name}_hash" not in existing_columns
    )
    return df.selectExpr(
        "*", *(f"xxhash64({name}) AS {name}_hash" for name in unhashed_fields)
    )


def with_content_hashes(ads: DataFrame) -> DataFrame:
    """Apply :func:`with_field_hashes` to all compared fields except the audience arrays."""
    return with_field_hashes(
        ads, [name for name in COMPARED_FIELDS if name not in DISTRIBUTIONS]
    )


def with_fingerprint(
    df: DataFrame, fields: Sequence[str] = COMPARED_FIELDS
) -> DataFrame:
    """Add the per-field ``hashes`` array and its combined ``digest``, unless already present.

    If the input has only ``digest``, ``hashes`` is set to null.
    """
    if "digest" in df.columns:
        null_hashes = F.lit(None).cast("array<bigint>")
        return df if "hashes" in df.columns else df.withColumn("hashes", null_hashes)
    if "hashes" in df.columns:
        return df.selectExpr("*", "xxhash64(hashes) AS digest")
    hash_columns = [f"{name}_hash" for name in fields]
    fingerprint = (
        f"array({', '.join(hash_columns)}) AS hashes",
        "xxhash64(hashes) AS digest",
    )
    return (
        with_field_hashes(df, fields).selectExpr("*", *fingerprint).drop(*hash_columns)
    )


def classify_changes(
    sightings: DataFrame, existing: DataFrame, fields: Sequence[str] = COMPARED_FIELDS
) -> DataFrame:
    """Add ``status`` (new, changed or unchanged) and ``changed_fields`` to each distinct sighting.

    Each sighting is compared with the ad's previous one, or with ``existing`` if it is the first.
    This is equivalent to comparing with the version stored at the time, because any skipped
    sighting matched that version. The output includes ``hashes``, which can replace the full
    row in ``existing``. ``digest`` alone also detects changes, but cannot identify the fields.
    """
    lagged = with_lag_columns(
        deduplicate_sightings(with_fingerprint(sightings, fields)),
        key="id",
        order=ARRIVAL_ORDER,
        block=arrival_block(),
        values=("digest", "hashes"),
        seeds=with_fingerprint(existing, fields),
    )
    field_diffs = ", ".join(
        f"IF(hashes[{index}] != previous_hashes[{index}], '{name}', NULL)"
        for index, name in enumerate(fields)
    )
    status = """
        CASE
            WHEN previous_digest IS NULL THEN 'new'
            WHEN previous_digest = digest THEN 'unchanged'
            ELSE 'changed'
        END AS status
    """
    changed_fields = (
        f"IF(previous_digest != digest, concat_ws(',', {field_diffs}), NULL)"
    )
    classified = lagged.selectExpr("*", status, f"{changed_fields} AS changed_fields")
    return classified.drop("previous_digest", "previous_hashes")


def filter_new_or_changed(classified: DataFrame) -> DataFrame:
    """Return the sightings that create a new version of their ad."""
    return classified.filter("status != 'unchanged'")


def get_latest_changes(classified: DataFrame, *columns: str) -> DataFrame:
    """Return the latest new or changed sighting per ad, ignoring later unchanged ones."""
    changes = filter_new_or_changed(classified).select("id", *ARRIVAL_ORDER, *columns)
    return last_per_key(changes, ["id"], ARRIVAL_ORDER)


def attach_sighting_content(
    selected: DataFrame, sightings: DataFrame, *columns: str
) -> DataFrame:
    """Join selected sightings to their full content, keeping ``columns`` from ``selected``."""
    content = sightings.select(*VERSION_COLUMNS, *ARRIVAL_ORDER, "captured_at")
    return deduplicate_sightings(
        content.join(selected.select(*SIGHTING_KEY, *columns), [*SIGHTING_KEY])
    )


def apply_changes(ads: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert one row per ad, adding the source poll id as ``replaced_in`` (null if unchanged).

    Upserted ads are marked as pending upload and their activity is reset to unknown. The result
    keeps the columns of ``ads``, which only needs to contain the state columns.
    """
    upserts = updates.withColumnRenamed("captured_at", "capture_date_time").selectExpr(
        "*", "false AS uploaded", "batch_id AS replaced_in"
    )
    unchanged = ads.join(updates.select("id"), "id", "left_anti")
    return union_by_name(unchanged, upserts).select(*ads.columns, "replaced_in")


def _explode_distribution(
    versions: DataFrame, name: str, columns: Sequence[str]
) -> DataFrame:
    exploded = versions.select(*columns, "id", "batch_id", F.posexplode(name))
    detail_exprs = (
        "id AS ad_id",
        "pos AS list_pos",
        "col.*",
        "batch_id",
        "false AS uploaded",
    )
    return exploded.selectExpr(*columns, *detail_exprs)


def explode_regions(versions: DataFrame, *columns: str) -> DataFrame:
    """Explode each version's region array into rows pending upload, keeping ``columns``."""
    return _explode_distribution(versions, "regions", columns)


def explode_demographics(versions: DataFrame, *columns: str) -> DataFrame:
    """Explode each version's age and gender array into rows pending upload, keeping ``columns``."""
    return _explode_distribution(versions, "demographics", columns)


def filter_details_by_ads(details: DataFrame, ads: DataFrame) -> DataFrame:
    """Return the detail rows that belong to the given ads."""
    return details.join(ads.selectExpr("id AS ad_id"), "ad_id", "left_semi")


def replace_rows_of_ads(
    details: DataFrame, ads: DataFrame, fresh: DataFrame
) -> DataFrame:
    """Replace all detail rows of the given ads with the rows in ``fresh``."""
    return details.join(
        ads.selectExpr("id AS ad_id"), "ad_id", "left_anti"
    ).unionByName(fresh)


def new_keywords(keywords: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return the (ad, search term) pairs not yet stored, each with its earliest ``batch_id``."""
    grouped = sightings.groupBy(
        F.col("id").alias("ad_id"), F.col("search_term").alias("keyword")
    )
    return (
        grouped.agg(F.min("batch_id").alias("batch_id"))
        .join(keywords, ["ad_id", "keyword"], "left_anti")
        .withColumn("uploaded", F.lit(False))
    )


def add_keywords(keywords: DataFrame, sightings: DataFrame) -> DataFrame:
    """Append new (ad, search term) pairs. Existing pairs are kept even if their ad has changed."""
    return keywords.unionByName(new_keywords(keywords, sightings))
