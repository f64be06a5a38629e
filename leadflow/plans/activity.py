"""Queries for chat and call activity, response times and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.clock import ReportClock
from leadflow.operators import activity, handoffs, sketches
from leadflow.plans.inputs import DEFAULT_CLOCK, clean_leads
from leadflow.sources.tables import read_table


def agent_daily_activity(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Count chats and calls by agent and event date."""
    leads = clean_leads(spark, data_dir, clock)
    return activity.agent_daily_activity(
        _read_touches(spark, data_dir), leads, clock.zone
    )


def speed_to_first_call(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Aggregate outcomes by the time from first contact to the first outbound call."""
    leads = clean_leads(spark, data_dir, clock)
    return activity.speed_to_first_call(leads, _read_touches(spark, data_dir), clock)


def follow_up_by_arrival_hour(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Aggregate call response times and lead outcomes by arrival weekday and hour."""
    leads = clean_leads(spark, data_dir, clock)
    return activity.follow_up_by_arrival_hour(
        leads, _read_touches(spark, data_dir), clock
    )


def call_attempt_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the answer rate by call attempt number."""
    return activity.call_attempt_yield(
        _read_touches(spark, data_dir), clean_leads(spark, data_dir)
    )


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Estimate distinct leads with a chat or call over rolling 1-, 7- and 21-day windows."""
    leads = clean_leads(spark, data_dir, clock)
    return sketches.rolling_reach(
        _read_touches(spark, data_dir), leads, zone=clock.zone
    )


def approx_first_call_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of time to first call per source, in minutes."""
    return sketches.first_call_quantiles(
        clean_leads(spark, data_dir), _read_touches(spark, data_dir)
    )


def closer_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from handoff to the closer's first call, for hot and other leads."""
    return handoffs.closer_response_times(
        read_table(spark, data_dir, "lead_changes"),
        _read_touches(spark, data_dir),
        read_table(spark, data_dir, "sales_calls"),
        read_table(spark, data_dir, "staff_directory"),
    )


def _read_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lead_touches")
