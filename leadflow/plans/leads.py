"""Queries for lead ingestion, cleaning and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.clock import ReportClock
from leadflow.functions.periods import FLOW_DAYS, TREND_DAYS
from leadflow.jobs import ingest
from leadflow.operators import cleaning, periods, privacy, worklists
from leadflow.plans.inputs import DEFAULT_CLOCK, clean_leads, lead_source
from leadflow.sources.tables import read_table, read_table_for_parsing
from leadflow.storage.scratch import new_scratch_path


def scan_leads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate the lead table's schema, write a typed landing copy and read it back."""
    return ingest.land_leads(
        spark, lead_source(data_dir), folder or new_scratch_path(spark, "landing")
    )


def import_lead_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Import each lead's latest valid record from overlapping CSV exports; quarantine bad lines."""
    lines = read_table_for_parsing(spark, data_dir, "lead_export_lines")
    return ingest.import_lead_export(lines, folder or new_scratch_path(spark, "import"))


def exclude_test_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead table without test and QA records."""
    return cleaning.exclude_test_leads(read_table(spark, data_dir, "lead_report"))


def normalize_leads(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each clean lead's local arrival date, source, counters and AI flag, with defaults."""
    return clean_leads(spark, data_dir, clock).select(
        "lead_id", "d", "fuente", "cc", "oc", "ai"
    )


def period_flags(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Flag the headline KPI periods each clean lead falls in, to support drill-down."""
    return periods.period_flags(
        clean_leads(spark, data_dir, clock).select("lead_id", "d"), clock
    )


def trailing_days(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return clean leads in the trailing 7-day flow diagram and 21-day trend windows."""
    leads = clean_leads(spark, data_dir, clock)
    windowed_leads = periods.trailing_windows(leads, clock, (FLOW_DAYS, TREND_DAYS))
    return windowed_leads.select("days", "lead_id", "first_contact_at", "d", "fuente")


def classify_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean lead's disposition and funnel status."""
    classified = cleaning.classify_disposition(clean_leads(spark, data_dir))
    return classified.select("lead_id", "disposition", "status")


def classify_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean lead's full path through the flow diagram, starting at its source."""
    classified = cleaning.classify_flow(clean_leads(spark, data_dir))
    return classified.select("lead_id", "fuente", "ai", "bucket", "channel", "closer")


def classify_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both the funnel and flow diagram classifications for each clean lead."""
    classified = cleaning.classify_flow(
        cleaning.classify_disposition(clean_leads(spark, data_dir))
    )
    return classified.select("lead_id", "status", "bucket", "channel", "closer")


def lead_detail(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the publishable columns for every clean lead."""
    return worklists.lead_detail(clean_leads(spark, data_dir, clock), clock.zone)


def redacted_lead_detail(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the publishable columns, redacting any text that contains the lead's contact data."""
    redacted = privacy.redact_pii_leaks(exclude_test_leads(spark, data_dir))
    return worklists.lead_detail(redacted, clock.zone)
