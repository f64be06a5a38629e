"""Queries for ad spend and cost per lead, handoff and win."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.clock import ReportClock
from leadflow.jobs import ingest, report
from leadflow.operators import spend
from leadflow.plans.inputs import DEFAULT_CLOCK, clean_leads, resolved_spend
from leadflow.sources.tables import read_table, read_table_for_parsing
from leadflow.storage.scratch import new_scratch_path


def ingest_spend(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse lifetime spend from each ad platform response and record failed responses."""
    responses = read_table_for_parsing(spark, data_dir, "spend_replies")
    readings = ingest.ingest_spend(
        responses, folder or new_scratch_path(spark, "spend")
    )
    return spend.cast_amounts_to_double(readings)


def resolve_spend(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each campaign's spend as of the report time.

    Uses the live value if the campaign's latest request succeeded, otherwise the fallback.
    """
    return spend.cast_amounts_to_double(resolved_spend(spark, data_dir, clock))


def join_spend_to_sources(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Join each paid source's spend to its all-time lead count."""
    spend_df = resolved_spend(spark, data_dir, clock)
    leads = clean_leads(spark, data_dir, clock)
    return spend.cast_amounts_to_double(spend.join_spend_to_sources(spend_df, leads))


def cost_per_lead(
    spark: SparkSession,
    data_dir: str,
    clock: ReportClock = DEFAULT_CLOCK,
    folder: str | None = None,
) -> DataFrame:
    """Run the spend job and return the lifetime cost per lead for each paid source."""
    costs = report.write_cost_per_lead(
        read_table(spark, data_dir, "ad_campaigns"),
        read_table(spark, data_dir, "spend_replies"),
        clean_leads(spark, data_dir, clock),
        folder or new_scratch_path(spark, "spend"),
        clock,
    )
    return spend.cast_amounts_to_double(costs)


def daily_campaign_spend(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Derive daily spend per campaign from the ad platform's cumulative totals."""
    responses = read_table_for_parsing(spark, data_dir, "spend_replies")
    return spend.cast_amounts_to_double(
        spend.daily_campaign_spend(responses, clock.zone)
    )


def cost_per_lead_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paid source's cost per lead as of each past report run."""
    history = spend.cost_per_lead_history(
        read_table(spark, data_dir, "ad_campaigns"),
        read_table_for_parsing(spark, data_dir, "spend_replies"),
        clean_leads(spark, data_dir),
        read_table(spark, data_dir, "report_runs"),
    )
    return spend.cast_amounts_to_double(history)


def campaign_cost_per_outcome(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute each campaign's cost per lead, handoff and win using first-touch attribution."""
    costs = spend.campaign_cost_per_outcome(
        read_table(spark, data_dir, "ad_campaigns"),
        read_table(spark, data_dir, "spend_replies"),
        read_table(spark, data_dir, "lead_touches"),
        clean_leads(spark, data_dir, clock),
        clock,
    )
    return spend.cast_amounts_to_double(costs)
