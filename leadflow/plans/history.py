"""Incremental updates and historical queries based on the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.clock import ReportClock
from leadflow.jobs import erasure, incremental, quality
from leadflow.operators import handoffs, history
from leadflow.plans.inputs import DEFAULT_CLOCK
from leadflow.sources.tables import read_table
from leadflow.storage.scratch import new_scratch_path


def merge_lead_changes(
    spark: SparkSession,
    data_dir: str,
    clock: ReportClock = DEFAULT_CLOCK,
    folder: str | None = None,
) -> DataFrame:
    """Merge changes made since the report time into a stored copy of the lead table."""
    extract = read_table(spark, data_dir, "lead_report")
    folder = folder or new_scratch_path(spark, "merge")
    return incremental.merge_lead_changes(
        extract, _read_changes(spark, data_dir), folder, clock
    )


def update_daily_totals(
    spark: SparkSession,
    data_dir: str,
    clock: ReportClock = DEFAULT_CLOCK,
    folder: str | None = None,
) -> DataFrame:
    """Incrementally update stored daily totals per source with changes since the report time."""
    extract = read_table(spark, data_dir, "lead_report")
    folder = folder or new_scratch_path(spark, "totals")
    return incremental.update_daily_totals(
        extract, _read_changes(spark, data_dir), folder, clock
    )


def erase_deleted_leads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write copies of the tables without deleted leads and return an erasure summary per table."""
    tables = {name: read_table(spark, data_dir, name) for name in erasure.PURGED_TABLES}
    return erasure.erase_deleted_leads(
        tables, folder or new_scratch_path(spark, "erasure")
    )


def lead_status_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the effective-dated status history of each lead."""
    folder = folder or new_scratch_path(spark, "history")
    return quality.write_status_history(_read_changes(spark, data_dir), folder)


def funnel_as_it_stood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel for leads in the change feed as of each past report run."""
    runs = read_table(spark, data_dir, "report_runs")
    return history.funnel_as_it_stood(_read_changes(spark, data_dir), runs)


def restated_daily_figures(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compare each day's current metrics with their original end-of-day values."""
    return history.restated_daily_figures(_read_changes(spark, data_dir), clock.zone)


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CRM stage transition frequencies and the time in stage before each transition."""
    return history.stage_transitions(_read_changes(spark, data_dir))


def cohort_handoff_curve(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute each weekly cohort's handoff rate within 1, 3, 7 and 14 days."""
    return history.cohort_handoff_curve(_read_changes(spark, data_dir), zone=clock.zone)


def sales_cycle_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative probability of a win or closure by source and days since handoff."""
    return handoffs.sales_cycle_curve(_read_changes(spark, data_dir))


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lead_changes")
