"""Track political advertising: run a job against a warehouse, or answer a named query."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from hustings import schemas
from hustings.config import ReportRules, Scope
from hustings.jobs import (
    breakdowns,
    dimensions,
    platforms,
    publish,
    reports,
    setup,
    validation,
)
from hustings.jobs.backfill import backfill_search_terms
from hustings.jobs.cycle import run_cycle
from hustings.jobs.ingest import ingest_batch, poll_summary
from hustings.jobs.landing import load_json_lines, load_label_file
from hustings.models import affiliation
from hustings.operators.quality import DataQualityError
from hustings.plans.catalog import named_queries
from hustings.session import build_session, local_settings
from hustings.sources.ad_state import drop_old_versions
from hustings.sources.files import Files
from hustings.sources.scratch import Scratch
from hustings.sources.tables import TableFolder
from hustings.sources.warehouse import Warehouse
from hustings.streaming import polls, responses, uploads

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

_ARGUMENT_HELP = {
    "warehouse": "the folder that holds the warehouse",
    "landed": "a folder of landed tables, each called <name>.parquet",
    "source": "a folder of existing tables, each called <name>.parquet",
    "target": "the warehouse that receives the files and the loaded table",
    "sheet": "the hand-edited CSV file",
    "inbox": "the folder into which deliveries of Parquet files are moved",
    "statement": "for example: SELECT * FROM daily_totals",
}


def bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Create all tables and run the first polls into them."""
    landed = TableFolder(spark, args.landed)
    pages = landed.read(schemas.ARCHIVE_PAGES)
    batches = landed.read(schemas.POLL_BATCHES)
    setup.bootstrap_store(Warehouse(spark, args.warehouse), pages, batches, args.now)


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Start a warehouse from existing tables, without copying them."""
    source = TableFolder(spark, args.source)
    files = Files(spark, args.source)
    tables = (*schemas.STORE_TABLES, *schemas.PUBLISHED_TABLES)
    found = [table for table in tables if all(map(files.exists, source.folders(table)))]
    setup.adopt_tables(Warehouse(spark, args.warehouse), source, found)


def cycle(spark: SparkSession, args: Namespace) -> None:
    """Run all six jobs, or resume an interrupted run."""
    warehouse = Warehouse(spark, args.warehouse)
    landed = TableFolder(spark, args.landed)
    files = {
        "label_file": args.labels,
        "rate_files": args.rates,
        "page_files": args.json,
    }
    options = {"details": args.details, **files, **_ingest_options(args)}
    run_cycle(warehouse, landed, args.rules, args.now, **options)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Apply the landed polls to the store."""
    warehouse = Warehouse(spark, args.warehouse)
    landed = TableFolder(spark, args.landed)
    with Scratch(spark, "landed") as scratch:
        if args.json:
            pages = load_json_lines(
                warehouse, args.json, schemas.ARCHIVE_PAGES, scratch
            )
        else:
            pages = landed.read(schemas.ARCHIVE_PAGES)
        ingest_batch(
            warehouse, pages, landed.read(schemas.POLL_BATCHES), **_ingest_options(args)
        )


def backfill_terms(spark: SparkSession, args: Namespace) -> None:
    """List the stored ads that mention a search term with which no poll has found them."""
    warehouse = Warehouse(spark, args.warehouse)
    landed = TableFolder(spark, args.landed)
    ads = warehouse.read(schemas.ADS)
    keywords = warehouse.read(schemas.AD_KEYWORDS)
    backfill_search_terms(warehouse, ads, landed.read(schemas.POLL_BATCHES), keywords)


def show_polls(spark: SparkSession, args: Namespace) -> None:
    """Show which polls are open or closed, and what the store holds from each."""
    summary = poll_summary(Warehouse(spark, args.warehouse))
    _write_or_show(summary.orderBy("batch_id", ascending=False), args.output)


def load_downloads(spark: SparkSession, args: Namespace) -> None:
    """Merge the landed downloads of other platforms into their current records."""
    lines = TableFolder(spark, args.landed).read(schemas.PLATFORM_DOWNLOADS)
    platforms.load_downloads(Warehouse(spark, args.warehouse), lines)


def export_worklist(spark: SparkSession, args: Namespace) -> None:
    """Write all funders to a CSV file for labelling, and print its path."""
    warehouse = Warehouse(spark, args.warehouse)
    dimensions.export_worklist(warehouse)
    print(dimensions.worklist_path(warehouse))


def refresh_rates(spark: SparkSession, args: Namespace) -> None:
    """Merge the landed rate responses into the stored rates."""
    landed = TableFolder(spark, args.landed).read(schemas.RATE_RESPONSES)
    dimensions.refresh_rates(Warehouse(spark, args.warehouse), landed)


def import_labels(spark: SparkSession, args: Namespace) -> None:
    """Replace the stored labels with those of an edited worklist."""
    with Scratch(spark, "landed") as scratch:
        sheet = load_label_file(spark, args.sheet, scratch)
        dimensions.import_labels(Warehouse(spark, args.warehouse), sheet, args.now)


def publish_store(spark: SparkSession, args: Namespace) -> None:
    """Send the waiting ads, and any chosen details, to the reporting side."""
    warehouse = Warehouse(spark, args.warehouse)
    publish.publish_batch(warehouse, args.rules)
    if args.details:
        publish.publish_details(warehouse, args.details)


def transfer(spark: SparkSession, args: Namespace) -> None:
    """Hand the waiting ads to another warehouse as CSV files."""
    ads = Warehouse(spark, args.warehouse).read(schemas.ADS)
    publish.transfer_ads(ads, Warehouse(spark, args.target))


def refresh_reports(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the dashboard's tables from the published ads."""
    warehouse = Warehouse(spark, args.warehouse)
    reports.refresh_reports(
        warehouse, reports.published_inputs(warehouse), args.rules, args.now
    )


def refresh_breakdowns(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the tables by age and gender, by region, and for the dashboard's filters."""
    warehouse = Warehouse(spark, args.warehouse)
    inputs = reports.published_inputs(warehouse)
    demographics = warehouse.read(schemas.PUBLISHED_DEMOGRAPHICS)
    regions = warehouse.read(schemas.PUBLISHED_REGIONS)
    breakdowns.refresh_demographic_facts(
        warehouse, inputs, demographics, args.rules, args.now
    )
    breakdowns.refresh_region_totals(warehouse, inputs, regions, args.rules)
    breakdowns.refresh_subtotals(warehouse, inputs, args.rules)


def suggest_labels(spark: SparkSession, args: Namespace) -> None:
    """Learn from the stored labels; save the models and their suggested parties and stances."""
    warehouse = Warehouse(spark, args.warehouse)
    ads = warehouse.read(schemas.ADS)
    labels = warehouse.read(schemas.FUNDER_AFFILIATIONS)
    affiliation.predict_funder_party(warehouse, ads, labels)
    affiliation.predict_ad_stance(warehouse, ads, labels)


def update_facts(spark: SparkSession, args: Namespace) -> None:
    """Restate only the daily facts, totals and creatives that are out of date."""
    warehouse = Warehouse(spark, args.warehouse)
    reports.incremental_facts(
        warehouse, reports.published_inputs(warehouse), args.rules, args.now
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Check the store's rules, and fail if one is broken."""
    warehouse = Warehouse(spark, args.warehouse)
    stored = TableFolder(spark, args.warehouse)
    validation.validate_store(warehouse, stored)
    outcomes = warehouse.mark(validation.RULES_PASSED)
    broken = [rule for rule, passed in outcomes.items() if not passed]
    if broken:
        raise DataQualityError(f"broken rules: {', '.join(broken)}")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the stored and the published ads without their earlier versions."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in (schemas.ADS, schemas.PUBLISHED_ADS):
        drop_old_versions(warehouse, table)


def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the table versions that may be deleted once no job or reader is running."""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)


def stream_polls(spark: SparkSession, args: Namespace) -> None:
    """Apply the finished polls whose records are in an inbox, and refresh the reports."""
    landed = TableFolder(spark, args.landed)
    polls.stream_polls(Warehouse(spark, args.warehouse), args.inbox, landed, args.rules)


def stream_responses(spark: SparkSession, args: Namespace) -> None:
    """Extend the change feed, the alerts and the crawler's health from an inbox of responses."""
    warehouse = Warehouse(spark, args.warehouse)
    ads = warehouse.read(schemas.ADS)
    labels = warehouse.read(schemas.FUNDER_AFFILIATIONS)
    responses.stream_changes(warehouse, args.inbox)
    responses.stream_new_ad_alerts(warehouse, args.inbox, ads, labels)
    responses.stream_crawl_health(warehouse, args.inbox)


def stream_uploads(spark: SparkSession, args: Namespace) -> None:
    """Update the published ads and the funders' totals from an inbox of uploads."""
    warehouse = Warehouse(spark, args.warehouse)
    uploads.stream_publish_ads(warehouse, args.inbox)
    uploads.stream_funder_totals(warehouse, args.inbox, args.rules.funder_threshold)


def query(spark: SparkSession, args: Namespace) -> None:
    """Answer a named query over a warehouse or a folder of tables."""
    answer = named_queries()[args.name]
    options = (
        {"rules": args.rules} if "rules" in inspect.signature(answer).parameters else {}
    )
    _write_or_show(answer(spark, args.tables, **options), args.output)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement over the tables of a warehouse."""
    Warehouse(spark, args.warehouse).create_views()
    _write_or_show(spark.sql(args.statement), args.output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _extract_settings(args: Namespace, settings: type) -> dict[str, object]:
    """The fields of a settings class for which an option of the same name was given."""
    values = {field.name: getattr(args, field.name, None) for field in fields(settings)}
    return {name: value for name, value in values.items() if value is not None}


def _ingest_options(args: Namespace) -> dict[str, object]:
    chosen = _extract_settings(args, Scope)
    return {
        "scope": Scope(**chosen) if chosen or args.scoped else None,
        "finished_only": args.finished_only,
        "guard_incomplete": args.guard_incomplete,
    }


def _add_rule_options(parser: ArgumentParser) -> None:
    option = parser.add_argument_group("report rules").add_argument
    option("--as-of", type=date.fromisoformat, help="reporting day (default: today)")
    option(
        "--cutoff",
        type=date.fromisoformat,
        help="the last day that is too early to report",
    )
    option("--funder-threshold", type=int, help="report the funders that spent more")
    option(
        "--creative-threshold",
        type=float,
        help="list the creatives that cost more in a day",
    )
    option(
        "--full-calendar",
        action="store_true",
        help="report up to the latest stop date too",
    )


def _add_ingest_options(parser: ArgumentParser) -> None:
    option = parser.add_argument
    option("--json", metavar="PATH", help="read responses from JSON lines")
    option(
        "--finished-only",
        action="store_true",
        help="let new polls wait until they have ended",
    )
    option(
        "--guard-incomplete",
        action="store_true",
        help="let only complete polls stop ads",
    )
    note = f"Any of these drops the sightings outside the scope, which starts as {Scope()}."
    option = parser.add_argument_group("scope", note).add_argument
    option("--scoped", action="store_true", help="use that scope as it is")
    for name in ("--country", "--ad-type", "--ad-status"):
        option(name)
    option(
        "--platforms", type=lambda names: tuple(names.split(",")), metavar="NAME,..."
    )


def build_parser() -> ArgumentParser:
    """The command line: general options, then one command with its arguments."""
    parser = ArgumentParser(prog="hustings", description=__doc__)
    _add_rule_options(parser)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *arguments: str) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for argument in arguments:
            options.add_argument(argument, help=_ARGUMENT_HELP[argument])
        return options

    add(bootstrap, "warehouse", "landed")
    add(adopt, "warehouse", "source")
    cycle_options = add(cycle, "warehouse", "landed")
    ingest_options = add(ingest, "warehouse", "landed")
    cycle_options.add_argument(
        "--labels", metavar="PATH", help="read labels from this CSV file"
    )
    cycle_options.add_argument(
        "--rates", metavar="PATH", help="read rates from JSON lines"
    )
    for options in (cycle_options, ingest_options):
        _add_ingest_options(options)
    add(load_downloads, "warehouse", "landed")
    add(export_worklist, "warehouse")
    add(refresh_rates, "warehouse", "landed")
    add(import_labels, "warehouse", "sheet")
    for options in (cycle_options, add(publish_store, "warehouse")):
        options.add_argument(
            "--details",
            nargs="+",
            choices=publish.DETAILS,
            default=(),
            help="details to send",
        )
    add(backfill_terms, "warehouse", "landed")
    add(transfer, "warehouse", "target")
    add(refresh_reports, "warehouse")
    add(refresh_breakdowns, "warehouse")
    add(suggest_labels, "warehouse")
    add(update_facts, "warehouse")
    add(validate, "warehouse")
    add(compact, "warehouse")
    add(unused_folders, "warehouse")
    add(stream_polls, "warehouse", "inbox", "landed")
    add(stream_responses, "warehouse", "inbox")
    add(stream_uploads, "warehouse", "inbox")
    query_options = add(query)
    query_options.add_argument(
        "name", choices=named_queries(), metavar="name", help="%(choices)s"
    )
    query_options.add_argument(
        "tables", help="a warehouse, or a folder of <name>.parquet tables"
    )
    sql_options = add(sql, "warehouse", "statement")
    for options in (query_options, sql_options, add(show_polls, "warehouse")):
        options.add_argument(
            "--output", help="a new folder for the result (default: show rows)"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data broke a rule."""
    args = build_parser().parse_args(argv)
    args.now = datetime.now(UTC)
    args.rules = ReportRules(
        **{"as_of": args.now.date()} | _extract_settings(args, ReportRules)
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hustings").setLevel(logging.INFO)
    spark = build_session(local_settings(args.local) if args.local else None)
    try:
        args.command(spark, args)
    except DataQualityError as error:
        logger.error("%s", error)
        return 1
    return 0
