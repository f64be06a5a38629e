"""Jobs that ingest raw inputs into typed tables and quarantine invalid records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.sources.lead_export import (
    get_latest_versions,
    line_outcomes,
    parse_export,
)
from leadflow.sources.lead_source import LeadSource, LeadSourceError, scan_leads
from leadflow.sources.spend_replies import spend_readings
from leadflow.storage.files import HadoopFileSystem, join_path
from leadflow.storage.scratch import scratch_folder
from leadflow.storage.sinks import replace_table, replace_tables

_log = logging.getLogger(__name__)


def land_leads(spark: SparkSession, source: LeadSource, folder: str) -> DataFrame:
    """Write a validated, typed copy of the lead source to the `leads` table and return it."""
    leads = scan_leads(spark, source)
    if source.is_files:
        fs = HadoopFileSystem(spark)
        paths = (
            fs.qualified(path) + "/"
            for path in (source.location, join_path(folder, "leads"))
        )
        shorter_path, longer_path = sorted(paths, key=len)
        if longer_path.startswith(shorter_path):
            raise LeadSourceError("the landed copy would overwrite the lead source")
    return replace_table(leads, folder, "leads")


def ingest_spend(replies: DataFrame, folder: str) -> DataFrame:
    """Write and return `spend_readings`, with one row per reply.

    Replies without an amount are also written to `failed_replies`, including their payload.
    """
    readings = replace_table(spend_readings(replies), folder, "spend_readings")
    failed_replies = readings.where(F.col("live_spend").isNull()).drop("live_spend")
    replace_table(failed_replies, folder, "failed_replies")
    return readings.drop("payload")


def import_lead_export(lines: DataFrame, folder: str) -> DataFrame:
    """Load each lead's latest valid version from CSV exports into `imported_leads` and return it.

    Invalid lines go to `quarantine` with a reason. `line_outcomes` records every line's outcome.
    """
    with scratch_folder(lines.sparkSession, "export") as scratch_path:
        parsed = replace_table(parse_export(lines), scratch_path, "parsed")
        invalid_lines = parsed.where(F.col("reason").isNotNull()).drop("lead")
        tables = {
            "imported_leads": get_latest_versions(parsed),
            "quarantine": invalid_lines,
        }
        leads = replace_tables(tables, folder)["imported_leads"]
        outcomes = replace_table(line_outcomes(parsed, leads), folder, "line_outcomes")
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "lines by outcome: %s", dict(outcomes.groupBy("outcome").count().collect())
        )
    return leads
