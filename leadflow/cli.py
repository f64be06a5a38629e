"""Command-line interface for scheduled and manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import UTC, datetime
from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession

from leadflow.clock import DEFAULT_ZONE, ReportClock
from leadflow.jobs.dashboard import build_dashboard
from leadflow.jobs.publishing import publish_latest_reports
from leadflow.jobs.report import refresh_report
from leadflow.plans.catalog import named_queries
from leadflow.schemas import TABLES
from leadflow.session import build_session
from leadflow.sources.lead_source import LOCATION_SETTING, LeadSource, LeadSourceError
from leadflow.sources.published_reports import read_document_files
from leadflow.sources.tables import read_optional_table
from leadflow.storage.files import join_path
from leadflow.storage.sinks import replace_table


class _UsageError(Exception):
    """Raised when the arguments parse but lack a value that the command requires."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Invalid arguments or configuration fail before any output is written."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadflow").setLevel(logging.INFO)
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except (LeadSourceError, _UsageError) as error:
        parser.error(str(error))


def _run_refresh(arguments: argparse.Namespace) -> None:
    overrides = {LOCATION_SETTING: arguments.leads} if arguments.leads else {}
    source = LeadSource.from_settings({**os.environ, **overrides})
    spark = _get_spark_session("refresh")
    document = refresh_report(
        spark,
        source,
        arguments.output,
        ReportClock(arguments.at, arguments.zone),
        campaigns=read_optional_table(spark, arguments.campaigns, "ad_campaigns"),
        replies=read_optional_table(spark, arguments.replies, "spend_replies"),
        redact=arguments.redact,
    )
    print(document)


def _run_dashboard(arguments: argparse.Namespace) -> None:
    for name in build_dashboard(
        _read_documents(_get_spark_session("dashboard"), arguments), arguments.output
    ):
        print(join_path(arguments.output, name))


def _run_publish(arguments: argparse.Namespace) -> None:
    publish_latest_reports(
        _read_documents(_get_spark_session("publish"), arguments), arguments.output
    )
    print(join_path(arguments.output, "sites"))


def _run(arguments: argparse.Namespace) -> None:
    query = named_queries()[arguments.query]
    query_params = inspect.signature(query).parameters
    output_dir = join_path(arguments.output, arguments.query)
    options = {"folder": output_dir} if "folder" in query_params else {}
    if "clock" in query_params:
        if arguments.at is None:
            raise _UsageError(
                f"{arguments.query} needs --at: when the lead table was extracted"
            )
        options["clock"] = ReportClock(arguments.at, arguments.zone)
    replace_table(
        query(_get_spark_session(arguments.query), arguments.tables, **options),
        output_dir,
        "result",
    )
    print(join_path(output_dir, "result"))


def _list(arguments: argparse.Namespace) -> None:
    for name, query in named_queries().items():
        print(f"{name:32} {inspect.getdoc(query)}")


def _get_spark_session(job_name: str) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(f"leadflow-{job_name}")


def _read_documents(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.format == "json":
        return read_document_files(spark, arguments.documents)
    return spark.read.schema(TABLES["report_documents"]).parquet(arguments.documents)


def _parse_timestamp(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


def _validate_timezone(name: str) -> str:
    if name not in available_timezones():
        raise argparse.ArgumentTypeError(f"unknown time zone {name}")
    return name


def _add_clock_arguments(parser: argparse.ArgumentParser, default: str | None) -> None:
    parser.add_argument(
        "--at",
        type=_parse_timestamp,
        default=default,
        help="report time: ISO 8601, UTC by default, or now",
    )
    parser.add_argument(
        "--zone",
        type=_validate_timezone,
        default=DEFAULT_ZONE,
        help="zone of the local days",
    )


def _add_document_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--documents", required=True, help="location of the published reports"
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="a table of documents, or a folder of JSON files",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadflow", description="Sales-lead reporting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    refresh = subparsers.add_parser("refresh", help="write the daily JSON report")
    refresh.add_argument(
        "--leads", help=f"location of the leads, if not in {LOCATION_SETTING}"
    )
    refresh.add_argument("--campaigns", help="Parquet table of ad campaigns")
    refresh.add_argument("--replies", help="Parquet table of the ad platform's replies")
    refresh.add_argument(
        "--output", required=True, help="folder for one report per date"
    )
    refresh.add_argument(
        "--redact", action="store_true", help="hide pasted contact data"
    )
    _add_clock_arguments(refresh, default="now")
    refresh.set_defaults(command=_run_refresh)

    dashboard = subparsers.add_parser(
        "dashboard", help="derive the dashboard's tables from reports"
    )
    _add_document_arguments(dashboard)
    dashboard.add_argument("--output", required=True, help="folder for the tables")
    dashboard.set_defaults(command=_run_dashboard)

    publish = subparsers.add_parser(
        "publish", help="keep each site's newest report at a fixed path"
    )
    _add_document_arguments(publish)
    publish.add_argument(
        "--output", required=True, help="folder for sites/<site_id>.json"
    )
    publish.set_defaults(command=_run_publish)

    run = subparsers.add_parser(
        "run", help="run a named query over a folder of input tables"
    )
    run.add_argument(
        "query", choices=named_queries(), metavar="query", help="see `list`"
    )
    run.add_argument("--tables", required=True, help="folder of the input tables")
    run.add_argument(
        "--output", required=True, help="folder for results and stored state"
    )
    _add_clock_arguments(run, default=None)
    run.set_defaults(command=_run)

    subparsers.add_parser("list", help="list the named queries").set_defaults(
        command=_list
    )
    return parser
