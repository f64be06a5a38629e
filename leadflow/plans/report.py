"""Queries for the full daily report and its individual sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.clock import ReportClock
from leadflow.jobs import report
from leadflow.operators import flow, funnel, kpis, periods, snapshot, trends, worklists
from leadflow.operators.spend import cast_amounts_to_double
from leadflow.plans.inputs import (
    DEFAULT_CLOCK,
    clean_leads,
    lead_source,
    resolved_spend,
)
from leadflow.sources import report_file
from leadflow.sources.tables import read_optional_table, read_table, table_path
from leadflow.storage.scratch import new_scratch_path


def refresh_report(
    spark: SparkSession,
    data_dir: str,
    clock: ReportClock = DEFAULT_CLOCK,
    folder: str | None = None,
) -> DataFrame:
    """Run the daily job and return its JSON document flattened to one row per value."""
    report_path = report.refresh_report(
        spark,
        lead_source(data_dir),
        folder or new_scratch_path(spark, "report"),
        clock,
        campaigns=read_optional_table(
            spark, table_path(data_dir, "ad_campaigns"), "ad_campaigns"
        ),
        replies=read_optional_table(
            spark, table_path(data_dir, "spend_replies"), "spend_replies"
        ),
    )
    return snapshot.flatten_snapshot(report_file.read_entries(spark, report_path))


def report_snapshot(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Build the report as one JSON entry per row, without writing a document."""
    leads = clean_leads(spark, data_dir, clock)
    return snapshot.report_snapshot(
        leads, resolved_spend(spark, data_dir, clock), clock
    )


def write_snapshot(
    spark: SparkSession,
    data_dir: str,
    clock: ReportClock = DEFAULT_CLOCK,
    folder: str | None = None,
) -> DataFrame:
    """Write the report and return the entry count and byte size of each section in the file."""
    entries = report_snapshot(spark, data_dir, clock)
    report_path = report_file.write_snapshot(
        entries, folder or new_scratch_path(spark, "report")
    )
    sections = report_file.read_entries(spark, report_path).groupBy("section")
    return sections.agg(
        F.count("*").alias("entries"), F.sum(F.octet_length("json")).alias("bytes")
    )


def headline_kpis(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the headline KPIs for today, yesterday, this month and last month in one row."""
    return kpis.headline_kpis(clean_leads(spark, data_dir, clock), clock)


def day_over_day(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute the six daily measures for today and yesterday."""
    return kpis.day_over_day(clean_leads(spark, data_dir, clock), clock)


def month_over_month(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute the four monthly measures for the month to date and the full prior month."""
    return kpis.month_over_month(clean_leads(spark, data_dir, clock), clock)


def prior_month_to_date(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Count leads for the prior month to date, for a like-for-like comparison."""
    return kpis.prior_month_to_date(clean_leads(spark, data_dir, clock), clock)


def daily_trend(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Count leads and handoffs per day over the last 21 days, oldest first."""
    return trends.daily_trend(clean_leads(spark, data_dir, clock), clock).orderBy("d")


def funnel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time funnel totals and hot lead counts in one row."""
    return funnel.funnel_totals(clean_leads(spark, data_dir))


def hot_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads at or above the 50% and 70% close probability thresholds."""
    return funnel.hot_leads(clean_leads(spark, data_dir))


def rank_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by all-time lead count."""
    return funnel.rank_sources(funnel.source_totals(clean_leads(spark, data_dir)))


def source_breakdown(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Count this month's leads and their handoffs per source."""
    return funnel.source_breakdown(clean_leads(spark, data_dir, clock), clock)


def source_flow_matrix(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Aggregate each source's flow from first contact to closer for the last seven days' leads."""
    return flow.source_flow_matrix(clean_leads(spark, data_dir, clock), clock)


def flow_totals(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Count the last seven days' active leads that were called and those that reached a closer."""
    return flow.flow_totals(
        flow.flow_matrix(clean_leads(spark, data_dir, clock), clock)
    )


def new_leads_today(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return today's leads as a worklist ranked by descending close probability."""
    return worklists.new_leads_today(clean_leads(spark, data_dir, clock), clock)


def recent_handoffs(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the 80 most recently active leads handed off to sales."""
    return worklists.recent_handoffs(clean_leads(spark, data_dir, clock), clock.zone)


def key_findings(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute the nine metrics for the report's findings directly from leads and spend."""
    leads = clean_leads(spark, data_dir, clock)
    spend = resolved_spend(spark, data_dir, clock)
    return cast_amounts_to_double(snapshot.key_findings(leads, spend, clock))


def lead_rollup(
    spark: SparkSession,
    data_dir: str,
    clock: ReportClock = DEFAULT_CLOCK,
    folder: str | None = None,
) -> DataFrame:
    """Write the compact additive rollup from which all report counts can be derived."""
    leads = clean_leads(spark, data_dir, clock)
    return report.write_rollup(leads, folder or new_scratch_path(spark, "rollup"))


def attach_as_of(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each past report date with its labels and the daily totals for its headline KPIs."""
    dates = periods.report_dates(read_table(spark, data_dir, "report_runs"), clock.zone)
    return periods.attach_as_of(
        kpis.daily_totals(clean_leads(spark, data_dir, clock)), dates
    )


def backfill_headline_kpis(
    spark: SparkSession,
    data_dir: str,
    clock: ReportClock = DEFAULT_CLOCK,
    folder: str | None = None,
) -> DataFrame:
    """Backfill headline KPIs for all past report dates, partitioned by date."""
    dates = periods.report_dates(read_table(spark, data_dir, "report_runs"), clock.zone)
    leads = clean_leads(spark, data_dir, clock)
    folder = folder or new_scratch_path(spark, "backfill")
    return report.backfill_headline_kpis(leads, dates, folder, clock.zone)
