"""Jobs that write the daily report and its related summary tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.clock import DEFAULT_ZONE, ReportClock
from leadflow.functions.leads import PAID_SOURCE
from leadflow.functions.qa_rules import DEFAULT_RULES, QaRules
from leadflow.operators.cleaning import exclude_test_leads, measure_leads
from leadflow.operators.kpis import headline_by_date
from leadflow.operators.privacy import redact_pii_leaks
from leadflow.operators.rollup import lead_rollup
from leadflow.operators.snapshot import report_snapshot
from leadflow.operators.spend import cost_per_lead, resolve_spend
from leadflow.schemas import PRIVATE_COLUMNS, TABLES, empty_table
from leadflow.sources.lead_source import LeadSource, scan_leads
from leadflow.sources.report_file import publish_latest, write_snapshot
from leadflow.storage.files import HadoopFileSystem, join_path
from leadflow.storage.scratch import scratch_folder
from leadflow.storage.sinks import replace_partitions, replace_table, replace_tables

_log = logging.getLogger(__name__)


def refresh_report(
    spark: SparkSession,
    source: LeadSource,
    folder: str,
    clock: ReportClock,
    *,
    campaigns: DataFrame | None = None,
    replies: DataFrame | None = None,
    rules: QaRules = DEFAULT_RULES,
    paid_source: str = PAID_SOURCE,
    redact: bool = False,
) -> str:
    """Write the report to `<folder>/<local date>/report.json` and return that path.

    The latest date's report is also published to `<folder>/latest.json`. Contact columns are dropped
    before any section is computed. All sections use a consistent snapshot of the leads: files are
    listed once, and a database or catalog table, which can change between reads, is staged first.
    Without `replies`, the fallback spend is used; without `campaigns`, the spend section is omitted.
    `redact` also masks free text that contains a lead's contact data.
    """
    clean_leads = exclude_test_leads(scan_leads(spark, source), rules)
    sanitized_leads = (redact_pii_leaks(clean_leads) if redact else clean_leads).drop(
        *PRIVATE_COLUMNS
    )
    campaign_spend = resolve_spend(
        empty_table(spark, TABLES["ad_campaigns"]) if campaigns is None else campaigns,
        empty_table(spark, TABLES["spend_replies"]) if replies is None else replies,
        clock,
    )
    with scratch_folder(spark, "refresh") as scratch_path:
        snapshot = (
            sanitized_leads
            if source.is_files
            else replace_table(sanitized_leads, scratch_path, "leads")
        )
        entries = report_snapshot(
            measure_leads(snapshot, clock.zone), campaign_spend, clock, paid_source
        )
        report_path = write_snapshot(
            entries, join_path(folder, clock.today.isoformat())
        )
    publish_latest(spark, folder)
    _log.info("wrote the report of %s to %s", clock.stamp, report_path)
    return report_path


def write_cost_per_lead(
    campaigns: DataFrame,
    replies: DataFrame,
    leads: DataFrame,
    folder: str,
    clock: ReportClock,
) -> DataFrame:
    """Write `campaign_spend` and `cost_per_lead`, and return the latter.

    Campaigns without live spend do not fail the job; they are written to `fallback_campaigns`.
    """
    campaign_spend = replace_table(
        resolve_spend(campaigns, replies, clock), folder, "campaign_spend"
    )
    tables = {
        "cost_per_lead": cost_per_lead(campaign_spend, leads),
        "fallback_campaigns": campaign_spend.where(~F.col("auto")).drop("auto"),
    }
    written_tables = replace_tables(tables, folder)
    if fallback_count := written_tables["fallback_campaigns"].count():
        _log.warning(
            "%d campaigns have no live spend and use their fallback", fallback_count
        )
    return written_tables["cost_per_lead"]


def write_rollup(leads: DataFrame, folder: str) -> DataFrame:
    """Write and return `lead_rollup`."""
    return replace_table(lead_rollup(leads), folder, "lead_rollup")


def backfill_headline_kpis(
    facts: DataFrame,
    dates: DataFrame,
    folder: str,
    zone: str = DEFAULT_ZONE,
    *,
    only_missing: bool = False,
) -> DataFrame:
    """Backfill `headline_kpis` for each `as_of` in `dates` and return the full table.

    The table is partitioned by date, and only the requested partitions are overwritten.
    `only_missing` skips partitions that already exist, to resume an interrupted run.
    """
    spark = facts.sparkSession
    if only_missing:
        partition_paths = HadoopFileSystem(spark).matching(
            join_path(folder, "headline_kpis", "as_of=*")
        )
        existing_dates = [path.rpartition("=")[2] for path in partition_paths]
        dates = dates.where(~F.col("as_of").cast("string").isin(existing_dates))
    # The output is tiny, so without repartitioning a single task would write every date's file.
    n_partitions = spark.sparkContext.defaultParallelism
    kpis = headline_by_date(facts, dates, zone).repartition(n_partitions)
    return replace_partitions(kpis, folder, "headline_kpis", "as_of")
