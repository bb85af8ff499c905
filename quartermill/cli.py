"""Build, check and publish the quarterly reports on a portfolio of research projects."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quartermill.jobs import Job, discover_jobs
from quartermill.period import Period
from quartermill.plans.delivery.close import close_period, compute_control_totals
from quartermill.plans.delivery.release import PeriodReleases
from quartermill.plans.delivery.review import audit_delivery, errata
from quartermill.plans.delivery.workbook_close import close_from_workbooks
from quartermill.plans.landing.evolution import EvolvingTables
from quartermill.plans.landing.extracts import (
    ingest_csv_file,
    ingest_csv_folder,
    summarize_ingestion,
)
from quartermill.plans.landing.files import SOURCE_FOLDER, land_directory
from quartermill.plans.landing.table_load import read_landed_workbooks
from quartermill.plans.landing.versions import DirectoryHistory
from quartermill.plans.revisions.arrivals import INCREMENTAL_TABLES, read_arrivals
from quartermill.plans.revisions.refresh import FIXED_TABLES, MaterializedReport
from quartermill.session import build_session, literal_table
from quartermill.sinks.tables import CatalogTables, JdbcTables, Tables
from quartermill.sources.files import FileRequest, list_files
from quartermill.sources.schemas import SHEET_SCHEMAS
from quartermill.sources.tables import read_inputs, read_table, read_tables
from quartermill.streaming import feeds, filings, link_ingest, revisions, unit_figures

# Parsers for ``--set`` values, keyed by the type of the job parameter's default.
_PARSERS = {
    int: int,
    float: float,
    Fraction: Fraction,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    str: str,
    type(None): str,
}

# Maps each stream name to its start function and output reader.
_STREAMS = {
    "workbook_ingest": (
        link_ingest.start_workbook_ingest,
        lambda *args: link_ingest.read_ingested_links(*args).accepted,
    ),
    "portfolio_upsert": (
        revisions.start_portfolio_upsert,
        revisions.REVISED_PROJECTS.read,
    ),
    "unit_filings": (unit_figures.start_unit_filings, unit_figures.UNIT_FILINGS.read),
    "unit_companies": (
        unit_figures.start_unit_companies,
        unit_figures.UNIT_COMPANIES.read,
    ),
    "project_filings": (filings.start_project_filings, filings.first_year_filings),
}


def _parse_period(values: Sequence[str]) -> Period:
    label, *dates = values
    return Period(label, *map(date.fromisoformat, dates))


def _parse_job_parameters(job: Job, arguments: argparse.Namespace) -> dict[str, object]:
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    parsers = {
        name: _PARSERS[type(default)]
        for name, default in defaults.items()
        if type(default) in _PARSERS
    }
    overrides: dict[str, object] = {}
    for name, _, raw_value in (
        assignment.partition("=") for assignment in arguments.set
    ):
        if name not in parsers:
            raise SystemExit(
                f"{job.__name__} has no setting {name!r}; it has: {', '.join(parsers) or 'none'}"
            )
        overrides[name] = parsers[name](raw_value)
    if arguments.period:
        if "period" not in defaults:
            raise SystemExit(f"{job.__name__} does not depend on a period")
        overrides["period"] = _parse_period(arguments.period)
    return overrides


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[arguments.job]
    return job(spark, arguments.data_dir, **_parse_job_parameters(job, arguments))


def _tables(spark: SparkSession, arguments: argparse.Namespace) -> Tables:
    if arguments.jdbc_url:
        return JdbcTables(spark, arguments.jdbc_url)
    return CatalogTables(spark, f"{arguments.destination}/tables", arguments.database)


def _close(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    period = _parse_period(arguments.period)
    run_time = arguments.run_time
    tables = _tables(spark, arguments)
    return compute_control_totals(
        close_period(
            spark, arguments.data_dir, arguments.destination, period, run_time, tables
        )
    )


def _close_workbooks(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    files = read_table(spark, arguments.data_dir, "planilhas")
    tables = _tables(spark, arguments)
    exports = close_from_workbooks(
        files,
        arguments.destination,
        _parse_period(arguments.period),
        arguments.run_time,
        tables,
    )
    rows = [
        (name, export.folder, export.manifest.count(), export.rejects.count())
        for name, export in exports.items()
    ]
    return literal_table(
        spark,
        rows,
        "report string, folder string, workbooks bigint, rejected_rows bigint",
    )


def _get_releases(spark: SparkSession, arguments: argparse.Namespace) -> PeriodReleases:
    return PeriodReleases(
        spark,
        arguments.destination,
        _parse_period(arguments.period),
        _tables(spark, arguments),
    )


def _release(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    releases = _get_releases(spark, arguments)
    releases.release(
        read_table(spark, arguments.data_dir, "planilhas"), arguments.run_time
    )
    return releases.column_totals()


def _restore_release(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    releases = _get_releases(spark, arguments)
    releases.restore(arguments.backup_label)
    return releases.column_totals()


def _prepare_release(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    label = _get_releases(spark, arguments).prepare(
        read_table(spark, arguments.data_dir, "planilhas"), arguments.run_time
    )
    return literal_table(spark, [(label,)], "backup_label string")


def _errata(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return errata(
        _get_releases(spark, arguments), arguments.old_label, arguments.new_label
    )


def _audit_release(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return audit_delivery(_get_releases(spark, arguments))


def _start_report(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    materialized = MaterializedReport(spark, arguments.destination)
    data_dir = arguments.data_dir
    inputs = read_inputs(spark, data_dir)
    initial_arrivals = read_arrivals(spark, data_dir)
    period = _parse_period(arguments.period)
    buckets = arguments.buckets
    materialized.start(
        inputs,
        initial_arrivals,
        period,
        buckets,
        arguments.indicators,
        arguments.companies,
    )
    return materialized.report()


def _refresh_report(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    materialized = MaterializedReport(spark, arguments.destination)
    materialized.refresh(
        arguments.number,
        read_arrivals(spark, arguments.arrivals_dir, *arguments.tables),
    )
    return materialized.changes().filter(f"refresh_no = {arguments.number}")


def _correct_report(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    materialized = MaterializedReport(spark, arguments.destination)
    table_names = arguments.tables
    materialized.correct(
        arguments.number,
        dict(zip(table_names, read_tables(spark, arguments.sheets_dir, *table_names))),
    )
    return materialized.changes().filter(f"refresh_no = {arguments.number}")


def _kept_indicators(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return MaterializedReport(spark, arguments.destination).indicators()


def _kept_companies(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    materialized = MaterializedReport(spark, arguments.destination)
    return (
        materialized.partner_changes()
        if arguments.changes
        else materialized.company_report()
    )


def _catch_up(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    start_stream, read_output = _STREAMS[arguments.stream]
    if start_stream is unit_figures.start_unit_companies:
        if not (arguments.data_dir and arguments.period):
            raise SystemExit(
                "unit_companies needs --data-dir for the portfolio, and --period"
            )
        portfolio = read_table(spark, arguments.data_dir, "portfolio")
        start_stream = partial(
            start_stream,
            projects=unit_figures.stage_eligible_projects(
                portfolio, _parse_period(arguments.period)
            ),
        )
    feeds.await_queries(start_stream(spark, arguments.feeds, arguments.destination))
    return read_output(spark, arguments.destination)


def _land(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return land_directory(spark, arguments.directory, arguments.data_dir).drop(
        "file_content"
    )


def _load_workbooks(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    tables = EvolvingTables(spark, arguments.destination)
    tables.load(
        arguments.number,
        read_landed_workbooks(spark, arguments.data_dir, arguments.folder),
    )
    return tables.history().filter(f"load_no = {arguments.number}")


def _ingest_csv(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return summarize_ingestion(
        ingest_csv_folder(
            spark, arguments.directory, arguments.data_dir, arguments.tables
        )
    )


def _load_csv(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return ingest_csv_file(
        spark,
        arguments.file,
        StructType.fromDDL(arguments.schema),
        arguments.destination,
    )


def _track_files(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    history = DirectoryHistory(spark, arguments.destination)
    listing_no = history.record_listing(arguments.directory, arguments.trust_times)
    return history.changes().filter(f"listing_no = {listing_no}")


def _list_files(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    request = FileRequest(
        arguments.name, arguments.regex, arguments.suffix, arguments.glob
    )
    return list_files(spark, arguments.directory).filter(request.matches())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quartermill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    period_kwargs = {
        "nargs": 4,
        "metavar": ("LABEL", "FIRST_DAY", "LAST_DAY", "GENERATED_ON"),
        "help": "days as YYYY-MM-DD",
    }

    def add_command(
        name: str, action: Callable | None, summary: str, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        if action:
            subparser.add_argument(
                "--output",
                help="write the result as Parquet to this new folder instead of showing it",
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=20,
                metavar="ROWS",
                help="how many rows to show",
            )
        return subparser

    close = add_command(
        "close",
        _close,
        "close a period from the input tables",
        "data_dir",
        "destination",
    )
    workbooks = add_command(
        "close-workbooks",
        _close_workbooks,
        "close from and to workbooks",
        "data_dir",
        "destination",
    )
    release = add_command(
        "release",
        _release,
        "deliver workbooks, tables and their backup",
        "data_dir",
        "destination",
    )
    restore = add_command(
        "restore-release",
        _restore_release,
        "deliver a backup again",
        "destination",
        "backup_label",
    )
    prepare = add_command(
        "prepare-release",
        _prepare_release,
        "make a backup, undelivered",
        "data_dir",
        "destination",
    )
    compare = add_command(
        "errata",
        _errata,
        "list how two backups differ",
        "destination",
        "old_label",
        "new_label",
    )
    audit = add_command(
        "audit-release",
        _audit_release,
        "compare what was delivered with its backup",
        "destination",
    )
    for delivery_parser in (
        close,
        workbooks,
        release,
        restore,
        prepare,
        compare,
        audit,
    ):
        target_group = delivery_parser.add_mutually_exclusive_group()
        target_group.add_argument(
            "--database", help="the catalog database for the report tables"
        )
        target_group.add_argument(
            "--jdbc-url", help="load the report tables into this database instead"
        )
        delivery_parser.add_argument("--period", required=True, **period_kwargs)
    for delivery_parser in (close, workbooks, release, prepare):
        delivery_parser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="names the run; by default, now",
        )

    start = add_command(
        "start-report",
        _start_report,
        "store a project report to keep current",
        "data_dir",
        "destination",
    )
    start.add_argument("--period", required=True, **period_kwargs)
    start.add_argument(
        "--buckets", type=int, help="more buckets make small refreshes cheaper"
    )
    start.add_argument(
        "--indicators", action="store_true", help="keep the unit indicators current too"
    )
    start.add_argument(
        "--companies", action="store_true", help="keep the company report current too"
    )
    refresh = add_command(
        "refresh-report",
        _refresh_report,
        "apply late rows to it",
        "arrivals_dir",
        "destination",
    )
    refresh.add_argument("tables", nargs="+", choices=INCREMENTAL_TABLES)
    correct = add_command(
        "correct-report",
        _correct_report,
        "apply corrected sheets to it",
        "sheets_dir",
        "destination",
    )
    correct.add_argument("tables", nargs="+", choices=FIXED_TABLES)
    for update_parser in (refresh, correct):
        update_parser.add_argument(
            "--number", type=int, required=True, help="what the log calls this refresh"
        )
    add_command(
        "kept-indicators",
        _kept_indicators,
        "read the unit indicators that are kept beside it",
        "destination",
    )
    companies = add_command(
        "kept-companies",
        _kept_companies,
        "read the company report that is kept beside it",
        "destination",
    )
    companies.add_argument(
        "--changes",
        action="store_true",
        help="read the log of its partner rows instead",
    )

    run = add_command("run", _run, "run one job")
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--period", **period_kwargs)
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as destination=FOLDER",
    )

    catch_up = add_command(
        "catch-up", _catch_up, "work off what has arrived in a stream's feeds"
    )
    catch_up.add_argument("stream", choices=_STREAMS)
    catch_up.add_argument(
        "feeds", help="holds one folder of Parquet files per input table"
    )
    catch_up.add_argument("destination")
    catch_up.add_argument("--data-dir")
    catch_up.add_argument("--period", **period_kwargs)

    add_command("jobs", None, "list the jobs")
    add_command(
        "land",
        _land,
        "create or replace the landing table from a directory",
        "directory",
        "data_dir",
    )
    load_workbooks = add_command(
        "load-workbooks",
        _load_workbooks,
        "add new workbooks to typed tables",
        "data_dir",
        "destination",
    )
    load_workbooks.add_argument(
        "--number", type=int, required=True, help="what the history calls this load"
    )
    load_workbooks.add_argument(
        "--folder", default=SOURCE_FOLDER, help="the landing folder to take them from"
    )
    ingest = add_command(
        "ingest-csv",
        _ingest_csv,
        "create or replace input tables from CSV files",
        "directory",
        "data_dir",
    )
    ingest.add_argument("tables", nargs="+", choices=SHEET_SCHEMAS)
    load_csv = add_command(
        "load-csv",
        _load_csv,
        "store one large CSV file as a table",
        "file",
        "destination",
    )
    load_csv.add_argument(
        "schema", help="the file's columns, like 'codigo string, valor decimal(18,2)'"
    )
    track = add_command(
        "track-files",
        _track_files,
        "log how a directory has changed",
        "directory",
        "destination",
    )
    track.add_argument(
        "--trust-times",
        action="store_true",
        help="do not read files whose size and time have stayed",
    )
    listing = add_command(
        "list-files", _list_files, "list the files of a directory", "directory"
    )
    for filter_name in ("name", "regex", "suffix", "glob"):
        listing.add_argument(f"--{filter_name}")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    result = arguments.action(
        SparkSession.getActiveSession() or build_session(), arguments
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=100)
