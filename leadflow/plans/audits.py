"""Data quality, reconciliation and privacy audits of the report's input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.clock import ReportClock
from leadflow.jobs import quality
from leadflow.operators import audits, privacy
from leadflow.plans.inputs import DEFAULT_CLOCK, clean_leads
from leadflow.sources.tables import read_table
from leadflow.storage.scratch import new_scratch_path


def test_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the test record filter's exclusion reasons per source."""
    return audits.exclusion_audit(read_table(spark, data_dir, "lead_report"))


def lead_quality_checks(
    spark: SparkSession,
    data_dir: str,
    clock: ReportClock = DEFAULT_CLOCK,
    folder: str | None = None,
) -> DataFrame:
    """Count violations of nine data quality checks and write the failing leads."""
    leads = clean_leads(spark, data_dir, clock)
    return quality.check_lead_quality(
        leads, folder or new_scratch_path(spark, "quality"), clock
    )


def privacy_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean leads whose contact data (PII) appears in a published column."""
    return privacy.find_pii_leaks(clean_leads(spark, data_dir))


def reconcile_activity_counters(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Find clean leads whose chat or call counter does not match the activity log."""
    touches = read_table(spark, data_dir, "lead_touches")
    return audits.reconcile_activity_counters(
        clean_leads(spark, data_dir, clock), touches, clock
    )


def reconcile_feed_with_table(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Find leads that differ between the change feed and the full extract."""
    extract = read_table(spark, data_dir, "lead_report")
    changes = read_table(spark, data_dir, "lead_changes")
    return audits.reconcile_feed_with_table(extract, changes, clock)


def ad_attribution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each chat started from an ad maps to exactly one lead with that ad's source."""
    return audits.ad_attribution_check(
        read_table(spark, data_dir, "lead_touches"),
        read_table(spark, data_dir, "ad_campaigns"),
        read_table(spark, data_dir, "lead_report"),
    )
