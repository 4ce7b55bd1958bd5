"""Job that records the history of ad versions before ingestion overwrites them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hustings.operators.versions import version_history, version_timeline
from hustings.schemas import AD_VERSIONS
from hustings.sources.archive import read_sightings
from hustings.sources.scratch import Scratch
from hustings.sources.warehouse import Warehouse, overwrite_table


def write_history(
    warehouse: Warehouse, stored: DataFrame, pages: DataFrame
) -> DataFrame:
    """Overwrite the history table with the ``stored`` versions plus any new ones in ``pages``."""
    with Scratch(warehouse.spark, "history") as scratch:
        sightings = scratch.keep(read_sightings(pages, keep_copies=True))
        timeline = scratch.keep(version_timeline(stored, sightings))
        return overwrite_table(
            warehouse, AD_VERSIONS, version_history(timeline, stored, sightings)
        )
