"""Analytical queries on current leads for the marketing and sales teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.clock import ReportClock
from leadflow.operators import funnel, kpis, trends, worklists
from leadflow.plans.inputs import DEFAULT_CLOCK, SEASON_START, clean_leads


def source_period_comparison(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compare each source with the prior day, the prior month and the prior month to date."""
    return kpis.source_period_comparison(clean_leads(spark, data_dir, clock), clock)


def funnel_cube(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Aggregate the funnel by source, arrival month and AI handling, with all subtotals."""
    return funnel.funnel_cube(clean_leads(spark, data_dir, clock))


def disposition_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down dispositions by source, showing where each is classified as abandoned."""
    return funnel.disposition_breakdown(clean_leads(spark, data_dir))


def ai_handling_comparison(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compare outcome rates with and without the AI agent, adjusted for source and month mix."""
    return funnel.ai_handling_comparison(clean_leads(spark, data_dir, clock))


def closer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each closer's workload and results."""
    return worklists.closer_scorecard(clean_leads(spark, data_dir))


def closer_hot_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closer's top 20 open hot leads by close probability."""
    return worklists.closer_hot_worklist(clean_leads(spark, data_dir))


def active_lead_aging(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Count open leads by source, CRM stage and idle time bucket."""
    return worklists.active_lead_aging(clean_leads(spark, data_dir, clock), clock)


def filled_daily_trend(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Build each source's gap-filled daily series for the season, with rolling totals."""
    return trends.filled_daily_trend(
        clean_leads(spark, data_dir, clock), SEASON_START, clock.today
    )


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Find complete days in the season on which a source's lead volume doubled or halved."""
    leads = clean_leads(spark, data_dir, clock)
    return trends.daily_volume_anomalies(leads, SEASON_START, clock.days_ago(1))
