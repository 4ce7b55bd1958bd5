"""Jobs that maintain the exchange rate and manually curated funder label dimensions."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from hustings.operators.funders import funder_worklist, order_worklist
from hustings.operators.rates import upsert_fx
from hustings.schemas import (
    ADS,
    EXCHANGE_RATES,
    FUNDER_AFFILIATIONS,
    QUARANTINED_LABELS,
)
from hustings.sources.csv_files import write_worklist_csv
from hustings.sources.label_sheet import read_affiliations, select_rejected_lines
from hustings.sources.rates import read_fx_rates
from hustings.sources.warehouse import Warehouse, overwrite_table

logger = logging.getLogger(__name__)

WORKLIST_FILE = "funder_worklist.csv"


def worklist_path(warehouse: Warehouse) -> str:
    """Return the path of the most recently exported worklist."""
    return f"{warehouse.root}/{WORKLIST_FILE}"


def export_worklist(warehouse: Warehouse) -> DataFrame:
    """Overwrite the labelling worklist CSV with all funders and return its numbered rows."""
    worklist = order_worklist(
        funder_worklist(warehouse.read(ADS), warehouse.read(FUNDER_AFFILIATIONS))
    )
    write_worklist_csv(worklist, worklist_path(warehouse))
    logger.info("the funder worklist is %s", worklist_path(warehouse))
    return worklist


def import_labels(warehouse: Warehouse, sheet: DataFrame, now: datetime) -> DataFrame:
    """Overwrite the stored labels with the sheet's valid rows and quarantine invalid rows."""
    with warehouse.transaction() as txn:
        txn.overwrite(FUNDER_AFFILIATIONS, read_affiliations(sheet, now))
        txn.overwrite(QUARANTINED_LABELS, select_rejected_lines(sheet))
    return warehouse.read(FUNDER_AFFILIATIONS)


def refresh_rates(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Upsert rate service responses into the exchange rate table and return the updated table."""
    merged = upsert_fx(warehouse.read(EXCHANGE_RATES), read_fx_rates(responses))
    return overwrite_table(warehouse, EXCHANGE_RATES, merged)
