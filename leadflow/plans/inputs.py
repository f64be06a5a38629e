"""Shared defaults and inputs for the named queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from leadflow.clock import ReportClock
from leadflow.operators.cleaning import prepare_leads
from leadflow.operators.spend import resolve_spend
from leadflow.sources.lead_source import LeadSource
from leadflow.sources.tables import read_table, table_path

# Default report time, fixed so that results are reproducible.
DEFAULT_CLOCK = ReportClock(datetime(2024, 3, 22, 15))

# First day of the sales season. Leads dated earlier are outliers.
SEASON_START = date(2023, 9, 1)


def lead_source(data_dir: str) -> LeadSource:
    """Return a source for the lead table in `data_dir` that validates its schema on read."""
    return LeadSource(table_path(data_dir, "lead_report"))


def clean_leads(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Read and normalize the leads, excluding test records and adding measure columns."""
    return prepare_leads(read_table(spark, data_dir, "lead_report"), clock.zone)


def resolved_spend(spark: SparkSession, data_dir: str, clock: ReportClock) -> DataFrame:
    """Return each campaign's lifetime spend as of the report time."""
    campaigns = read_table(spark, data_dir, "ad_campaigns")
    return resolve_spend(campaigns, read_table(spark, data_dir, "spend_replies"), clock)
