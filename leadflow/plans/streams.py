"""Streaming queries that update live tables with all available input.

When rerun with the same `folder`, a query resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.clock import ReportClock
from leadflow.operators.spend import cast_amounts_to_double
from leadflow.plans.inputs import DEFAULT_CLOCK, clean_leads
from leadflow.sources.tables import read_table, stream_table
from leadflow.storage.scratch import new_scratch_path
from leadflow.streaming import leads, spend, touches
from leadflow.streaming.live_table import LiveTable


def stream_current_leads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the latest record for each lead in the change feed."""
    table = leads.CurrentLeads(spark, folder or new_scratch_path(spark, "stream"))
    return _run_catch_up(spark, data_dir, table)


def stream_source_funnel(
    spark: SparkSession,
    data_dir: str,
    clock: ReportClock = DEFAULT_CLOCK,
    folder: str | None = None,
) -> DataFrame:
    """Maintain each source's all-time funnel from the extract and changes since the report time."""
    extract = read_table(spark, data_dir, "lead_report")
    table = leads.SourceFunnel(
        extract, folder or new_scratch_path(spark, "stream"), clock
    )
    return _run_catch_up(spark, data_dir, table)


def stream_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    clock: ReportClock = DEFAULT_CLOCK,
    folder: str | None = None,
) -> DataFrame:
    """Maintain the six daily measures for the 21-day trend window."""
    table = leads.DailyKpis(spark, folder or new_scratch_path(spark, "stream"), clock)
    return _run_catch_up(spark, data_dir, table)


def stream_recent_handoffs(
    spark: SparkSession,
    data_dir: str,
    clock: ReportClock = DEFAULT_CLOCK,
    folder: str | None = None,
) -> DataFrame:
    """Maintain the 80 most recently active handoffs, replacing leads that no longer qualify."""
    table = leads.RecentHandoffs(
        spark, folder or new_scratch_path(spark, "stream"), clock.zone
    )
    return _run_catch_up(spark, data_dir, table)


def stream_hot_lead_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit an alert the first time an open lead reaches each of the hot and very hot thresholds."""
    table = leads.HotLeadAlerts(spark, folder or new_scratch_path(spark, "stream"))
    return _run_catch_up(spark, data_dir, table)


def stream_campaign_spend(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track each campaign's latest valid spend and the number of failed requests since then."""
    table = spend.CampaignSpend(spark, folder or new_scratch_path(spark, "stream"))
    return cast_amounts_to_double(_run_catch_up(spark, data_dir, table))


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count chats and calls for clean leads by hour and source."""
    folder = folder or new_scratch_path(spark, "stream")
    return _run_catch_up(
        spark, data_dir, touches.HourlyActivity(clean_leads(spark, data_dir), folder)
    )


def stream_chats_without_callback(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Find chats from clean leads that were not followed by an outbound call within a day."""
    folder = folder or new_scratch_path(spark, "stream")
    table = touches.ChatsWithoutCallback(clean_leads(spark, data_dir), folder)
    return _run_catch_up(spark, data_dir, table)


def stream_contact_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each lead's chats and calls, splitting on inactivity gaps over 30 minutes."""
    table = touches.ContactSessions(spark, folder or new_scratch_path(spark, "stream"))
    return _run_catch_up(spark, data_dir, table)


def _run_catch_up(spark: SparkSession, data_dir: str, table: LiveTable) -> DataFrame:
    return table.catch_up(stream_table(spark, data_dir, table.feed))
