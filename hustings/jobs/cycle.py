"""The daily cycle: a six-stage pipeline from landed responses to the dashboard tables."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from hustings import schemas
from hustings.cleanup import regular_cleanup
from hustings.config import ReportRules, Scope
from hustings.jobs.dimensions import export_worklist, import_labels, refresh_rates
from hustings.jobs.ingest import ingest_batch
from hustings.jobs.landing import load_json_lines, load_label_file
from hustings.jobs.publish import publish_batch, publish_details
from hustings.jobs.reports import published_inputs, refresh_reports
from hustings.session import small_broadcasts
from hustings.sources.scratch import Scratch
from hustings.sources.tables import TableFolder
from hustings.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Checkpoint key for the latest cycle's reporting date and completed stages.
CYCLE_PROGRESS = "cycle"


def run_cycle(
    warehouse: Warehouse,
    landed: TableFolder,
    rules: ReportRules,
    now: datetime,
    scope: Scope | None = None,
    label_file: str | None = None,
    rate_files: str | None = None,
    page_files: str | None = None,
    details: Collection[str] = (),
    **ingest_options: bool,
) -> DataFrame:
    """Run all stages in order, each reading upstream output, and return the daily totals.

    A failed stage aborts the run. The next run for the same reporting date resumes after the last
    completed stage, while a run after a complete cycle starts a new one. Splitting the input across
    cycles produces the same published tables and reports as processing it in a single cycle.

    ``scope`` and ``ingest_options`` are passed to :func:`ingest_batch`. ``details`` selects the
    detail tables to publish with the ads. If given, ``label_file`` (edited CSV), ``rate_files`` and
    ``page_files`` (JSON Lines) are read instead of the corresponding tables in ``landed``.

    The stages run inside the :func:`small_broadcasts` and :func:`regular_cleanup` contexts.
    """
    spark = warehouse.spark
    scratch = Scratch(warehouse.spark, "cycle")

    def read_input(table: schemas.Table, path: str | None = None) -> DataFrame:
        return (
            load_json_lines(warehouse, path, table, scratch)
            if path
            else landed.read(table)
        )

    def ingest() -> None:
        pages = read_input(schemas.ARCHIVE_PAGES, page_files)
        polls = read_input(schemas.POLL_BATCHES)
        ingest_batch(warehouse, pages, polls, scope, **ingest_options)

    def read_label_sheet() -> DataFrame:
        if label_file:
            return load_label_file(spark, label_file, scratch)
        return read_input(schemas.LABEL_SHEET)

    def publish() -> None:
        publish_batch(warehouse, rules)
        if details:
            publish_details(warehouse, details)

    stages = {
        "ingest": ingest,
        "export_worklist": lambda: export_worklist(warehouse),
        "refresh_rates": lambda: refresh_rates(
            warehouse, read_input(schemas.RATE_RESPONSES, rate_files)
        ),
        "import_labels": lambda: import_labels(warehouse, read_label_sheet(), now),
        "publish": publish,
        "refresh_reports": lambda: refresh_reports(
            warehouse, published_inputs(warehouse), rules, now
        ),
    }
    as_of = rules.as_of.isoformat()
    checkpoint = warehouse.mark(CYCLE_PROGRESS, {})
    should_resume = checkpoint.get("as_of") == as_of and len(
        checkpoint["finished"]
    ) < len(stages)
    completed_stages = checkpoint["finished"] if should_resume else []
    with scratch, small_broadcasts(spark), regular_cleanup(spark):
        for name, run_stage in stages.items():
            if name in completed_stages:
                continue
            logger.info("running stage %s for %s", name, as_of)
            run_stage()
            completed_stages = [*completed_stages, name]
            with warehouse.transaction() as txn:
                txn.set_mark(
                    CYCLE_PROGRESS, {"as_of": as_of, "finished": completed_stages}
                )
    return warehouse.read(schemas.DAILY_TOTALS)
