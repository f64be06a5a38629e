"""Dashboard metrics for all published reports across sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.clock import ReportClock
from leadflow.jobs import dashboard as jobs
from leadflow.jobs import publishing
from leadflow.operators import dashboard, flow
from leadflow.operators.spend import cast_amounts_to_double
from leadflow.plans.inputs import DEFAULT_CLOCK
from leadflow.sources.published_reports import parse_reports, usable_reports
from leadflow.sources.tables import read_table_for_parsing
from leadflow.storage.scratch import new_scratch_path


def build_dashboard(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all dashboard tables and return each report's findings."""
    folder = folder or new_scratch_path(spark, "dashboard")
    return jobs.build_dashboard(_read_documents(spark, data_dir), folder)["findings"]


def read_snapshot(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load report documents into a typed table and summarize which are usable."""
    folder = folder or new_scratch_path(spark, "dashboard")
    return dashboard.summarize_reports(
        jobs.load_reports(_read_documents(spark, data_dir), folder)
    )


def kpi_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten KPI comparison cards for each report."""
    sections = ["hoy", "ayer", "mtd", "pm_full"]
    return dashboard.kpi_deltas(
        usable_reports(_read_documents(spark, data_dir), sections)
    )


def funnel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each funnel stage's percentage of total leads per report."""
    return dashboard.funnel_shares(
        usable_reports(_read_documents(spark, data_dir), ["funnel"])
    )


def source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's percentage of all-time leads per report."""
    return dashboard.source_share(
        usable_reports(_read_documents(spark, data_dir), ["fuentes"])
    )


def flow_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of each report's flow diagrams."""
    return flow.flow_nodes(_read_flow_matrices(spark, data_dir))


def flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted edges of each report's flow diagrams."""
    return flow.flow_edges(_read_flow_matrices(spark, data_dir))


def detail_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's worklist row counts alongside its total handoffs."""
    sections = ["funnel", "detalle_nuevos", "detalle_ventas"]
    return dashboard.detail_coverage(
        usable_reports(_read_documents(spark, data_dir), sections)
    )


def spend_cards_and_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each report's ad spend cards, like-for-like note and date captions."""
    sections = [
        *dashboard.CAPTIONS,
        "sankey_periodo",
        "pm_full",
        "pm_mtd_leads",
        "funnel",
        "meta",
    ]
    return dashboard.spend_cards_and_captions(
        usable_reports(_read_documents(spark, data_dir), sections)
    )


def consolidate_site_reports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate the daily funnel and cost per lead across sites, forward-filling missing days."""
    folder = folder or new_scratch_path(spark, "dashboard")
    return cast_amounts_to_double(
        jobs.consolidate_site_reports(_read_documents(spark, data_dir), folder)
    )


def publish_latest_reports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish each site's latest usable report to a fixed path and read the files back."""
    folder = folder or new_scratch_path(spark, "published")
    return publishing.publish_latest_reports(_read_documents(spark, data_dir), folder)


def audit_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that fail to load or contain inconsistent metrics."""
    sections = ["funnel", "fuentes", "sankey", "hot", "detalle_ventas", "meta"]
    return dashboard.audit_reports(
        parse_reports(_read_documents(spark, data_dir), sections)
    )


def missed_refreshes(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Find date ranges in which a site published no usable report."""
    parsed_reports = parse_reports(_read_documents(spark, data_dir), sections=())
    return dashboard.missed_refreshes(parsed_reports, clock.zone)


def site_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and first published daily lead and handoff counts for each site."""
    reports = usable_reports(_read_documents(spark, data_dir), ["today_lbl", "daily"])
    return dashboard.site_daily_series(reports)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_for_parsing(spark, data_dir, "report_documents")


def _read_flow_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.explode_list_section(
        usable_reports(_read_documents(spark, data_dir), ["sankey"]), "sankey"
    )
