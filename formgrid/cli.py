"""Command-line interface for running jobs from a scheduler."""

from __future__ import annotations

import json
import os
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from formgrid.errors import FormgridError
from formgrid.functions.slots import DEFAULT_TIMES, DEFAULT_ZONE, Schedule
from formgrid.plans.bundle import run_day, run_report
from formgrid.plans.capture import capture_changes
from formgrid.plans.live import run_extract, run_live_report
from formgrid.plans.scripted import Scripts
from formgrid.session import get_session
from formgrid.sinks.workbooks import DEFAULT_FORMAT, SheetFormat
from formgrid.sources.database import Database, Snapshot
from formgrid.sources.tables import MAX_SOURCES, read_sources, read_tables
from formgrid.storage.files import publish_table
from formgrid.streaming.bundles import ReportBundles
from formgrid.streaming.cells import LatestCells, WideReports
from formgrid.streaming.changes import (
    ChangeIngest,
    ChangeRouter,
    NewVariableAlerts,
    SlotActivity,
)
from formgrid.streaming.job import StreamJob, read_change_stream
from formgrid.streaming.records import LiveReport, StatusCounts

STREAM_JOBS = {
    "latest-cells": LatestCells,
    "wide-reports": WideReports,
    "live-report": LiveReport,
    "ingest": ChangeIngest,
    "route": ChangeRouter,
    "new-variables": NewVariableAlerts,
    "slot-activity": SlotActivity,
    "status-counts": StatusCounts,
}

_TABLES_HELP = "folder of Parquet tables"
_DATABASES_HELP = "JSON file that lists the source databases"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(SparkSession.getActiveSession() or get_session(), args)
    except FormgridError as error:
        print(f"formgrid: {error}", file=sys.stderr)
        return 1
    return 0


def load_databases(path: str) -> list[Database]:
    """Load a list of :class:`Database` configurations from a JSON file.

    To keep secrets out of the file, an entry's ``options_from_env`` maps JDBC options to the names
    of the environment variables that hold their values.
    """
    databases = []
    for entry in json.loads(Path(path).read_text(encoding="utf-8")):
        options = entry.pop("options", {})
        for option, env_var in entry.pop("options_from_env", {}).items():
            if env_var not in os.environ:
                raise FormgridError(
                    f"source {entry['label']!r} needs the variable {env_var}"
                )
            options[option] = os.environ[env_var]
        if "snapshot" in entry:
            entry["snapshot"] = Snapshot(**entry["snapshot"])
        databases.append(Database(**entry, options=options))
    return databases


def _run_report_command(spark: SparkSession, given: Namespace) -> None:
    settings = {
        "run_time": given.run_time or datetime.now(timezone.utc),
        **_get_bundle_settings(given),
    }
    if given.databases:
        _show_manifest(
            run_live_report(spark, load_databases(given.databases), **settings)
        )
    else:
        _show_manifest(run_report(spark, given.tables, **settings))


def _run_day_command(spark: SparkSession, given: Namespace) -> None:
    _show_manifest(
        run_day(spark, given.tables, day=given.day, **_get_bundle_settings(given))
    )


def _run_extract_command(spark: SparkSession, given: Namespace) -> None:
    run_extract(spark, load_databases(given.databases), given.output)


def _run_capture_command(spark: SparkSession, given: Namespace) -> None:
    capture_time = given.time or datetime.now(timezone.utc)
    capture_changes(spark, given.old, given.new, given.output, capture_time)


def _run_query_command(spark: SparkSession, given: Namespace) -> None:
    publish_table(given.query(spark, given.tables), given.output)


def _run_stream_command(spark: SparkSession, given: Namespace) -> None:
    _start_stream(
        spark, given, STREAM_JOBS[given.job](spark, given.output)
    ).awaitTermination()


def _run_bundles_command(spark: SparkSession, given: Namespace) -> None:
    if given.every and given.finish:
        raise FormgridError("--finish needs a run that stops; leave out --every")
    sources = read_sources(spark, given.tables)
    now = datetime.now(timezone.utc)
    job = ReportBundles(
        spark, given.output, sources, now, **_get_workbook_settings(given)
    )
    query = _start_stream(spark, given, job)
    if given.every and given.max_delay is not None:
        job.follow_clock(query, given.max_delay)
        return
    query.awaitTermination()
    if given.max_delay is not None:
        job.pass_time(now - given.max_delay)
    if given.finish:
        job.finish()


def _start_stream(
    spark: SparkSession, given: Namespace, job: StreamJob
) -> StreamingQuery:
    job.load(read_tables(spark, given.tables))
    streams = [
        read_change_stream(spark, f"{given.inbox}/{log}", log, given.max_bytes)
        for log in job.logs
    ]
    trigger = {"processingTime": given.every} if given.every else {"availableNow": True}
    return job.start(*streams, **trigger)


def _get_bundle_settings(given: Namespace) -> dict:
    scripts = Scripts(given.scripts, dict(given.argument)) if given.scripts else None
    bundle_settings = {
        "output": given.output,
        "strict": given.strict,
        "scripts": scripts,
    }
    return bundle_settings | _get_workbook_settings(given)


def _get_workbook_settings(given: Namespace) -> dict:
    return {
        "schedule": Schedule(given.slots, given.zone),
        "sheet_format": SheetFormat(
            given.max_rows,
            given.timestamp_pattern,
            given.decimal_comma,
            given.date_pattern,
        ),
    }


def _show_manifest(manifest: DataFrame) -> None:
    manifest.drop("files").show(MAX_SOURCES, truncate=False)


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"formgrid.queries.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError):
        raise ArgumentTypeError(f"there is no query {name}") from None


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parse_minutes(text: str) -> timedelta:
    if not text.isdecimal():
        raise ArgumentTypeError(f"{text!r} is not a number of minutes")
    return timedelta(minutes=int(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="formgrid")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable, help_text: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(command=handler)
        subparser.add_argument("--output", required=True, help="folder to publish to")
        return subparser

    run = add_command(
        "run", _run_report_command, "publish the workbooks of the slot that is due"
    )
    input_group = run.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--tables", help=_TABLES_HELP)
    input_group.add_argument("--databases", help=_DATABASES_HELP)
    run.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="UTC unless it has an offset; default now",
    )
    _add_bundle_options(run)

    day = add_command(
        "day", _run_day_command, "publish those of a day's slots that are missing"
    )
    day.add_argument("--tables", required=True, help=_TABLES_HELP)
    day.add_argument("--day", required=True, type=date.fromisoformat)
    _add_bundle_options(day)

    extract = add_command(
        "extract",
        _run_extract_command,
        "copy the source databases into a folder of tables",
    )
    extract.add_argument("--databases", required=True, help=_DATABASES_HELP)

    capture = add_command(
        "capture",
        _run_capture_command,
        "append the changes between two extracts to the logs",
    )
    capture.add_argument("--old", required=True, help="folder of the earlier extract")
    capture.add_argument("--new", required=True, help="folder of the later extract")
    capture.add_argument(
        "--time",
        type=datetime.fromisoformat,
        help="UTC unless it has an offset; default now",
    )

    query = add_command(
        "query", _run_query_command, "publish the result of a ready-made query"
    )
    query.add_argument("query", type=_find_query, help="such as audits.dropped_records")
    query.add_argument("--tables", required=True, help=_TABLES_HELP)

    stream = add_command(
        "stream", _run_stream_command, "start or resume a streaming job"
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    _add_stream_options(stream)

    bundles = add_command(
        "bundles",
        _run_bundles_command,
        "follow both change logs, and publish each slot that passes",
    )
    bundles.add_argument(
        "--finish", action="store_true", help="the logs have ended: close their slot"
    )
    bundles.add_argument(
        "--max-delay",
        type=_parse_minutes,
        metavar="MINUTES",
        help="changes reach the inbox within this time: close older slots even if a log is silent",
    )
    _add_stream_options(bundles)
    _add_workbook_options(bundles)
    return parser


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables", required=True, help="the extract that the changes follow"
    )
    parser.add_argument(
        "--inbox", required=True, help="folder with a subfolder per change log"
    )
    parser.add_argument("--max-bytes", type=int, help="most input per batch")
    parser.add_argument(
        "--every", help="keep running, such as '1 minute'; default: catch up, stop"
    )


def _add_bundle_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--scripts", help="folder with catalog.sql, layout.sql and values.sql"
    )
    parser.add_argument(
        "--argument",
        action="append",
        default=[],
        type=_parse_key_value,
        help="a script's NAME=VALUE",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a null required field"
    )
    _add_workbook_options(parser)


def _add_workbook_options(parser: ArgumentParser) -> None:
    parser.add_argument("--slots", nargs="+", default=DEFAULT_TIMES, metavar="HH:MM")
    parser.add_argument("--zone", default=DEFAULT_ZONE, help="time zone of the slots")
    parser.add_argument(
        "--max-rows",
        type=int,
        default=DEFAULT_FORMAT.max_rows,
        help="data rows per workbook",
    )
    parser.add_argument(
        "--date-pattern",
        default=DEFAULT_FORMAT.date_pattern,
        help="for cells and file names",
    )
    parser.add_argument(
        "--timestamp-pattern", help="for cells; default: the date and the time"
    )
    parser.add_argument(
        "--decimal-comma", action="store_true", help="read 1.234,50 as a number"
    )
