"""Job that loads weekly downloads from other platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hustings.schemas import PLATFORM_RECORDS, QUARANTINED_DOWNLOADS
from hustings.sources.other_archives import get_latest_records, parse_downloads
from hustings.sources.scratch import Scratch
from hustings.sources.warehouse import Warehouse


def load_downloads(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert complete downloads, quarantine invalid lines and return the current records.

    A later download updates only the records it contains, so loading is idempotent and
    independent of order.
    """
    with Scratch(
        warehouse.spark, "downloads"
    ) as scratch, warehouse.transaction() as txn:
        parsed = scratch.keep(parse_downloads(lines))
        accepted = parsed.filter("reason IS NULL").select(*PLATFORM_RECORDS.columns)
        rejected = parsed.filter("reason IS NOT NULL").select(
            *QUARANTINED_DOWNLOADS.columns
        )
        records = warehouse.read(PLATFORM_RECORDS).union(accepted)
        txn.overwrite(PLATFORM_RECORDS, get_latest_records(records))
        already_quarantined = warehouse.read(QUARANTINED_DOWNLOADS)
        txn.append(QUARANTINED_DOWNLOADS, rejected.subtract(already_quarantined))
    return warehouse.read(PLATFORM_RECORDS)
