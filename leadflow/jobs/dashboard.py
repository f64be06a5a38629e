"""Jobs that build the dashboard tables from all published reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators import dashboard, flow
from leadflow.sources.published_reports import parse_reports, usable_reports
from leadflow.storage.sinks import replace_table, replace_tables

# Maps each output table name to the report's list section that it is exploded from.
_LIST_TABLES = {
    "sources": "fuentes",
    "trend": "daily",
    "new_leads": "detalle_nuevos",
    "handoffs": "detalle_ventas",
}


def load_reports(documents_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse each document once, then write and return the typed, nested `reports` table.

    The `usable=true` partition contains reports with all their sections. The `usable=false`
    partition contains the remaining documents, each with a rejection reason.
    """
    return replace_table(
        parse_reports(documents_df), output_dir, "reports", partition_by="usable"
    )


def build_dashboard(documents_df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write all dashboard tables and `unusable_documents`, and return them keyed by name."""
    parsed_df = load_reports(documents_df, output_dir)
    reports_df = parsed_df.where("usable")
    matrices_df = dashboard.explode_list_section(reports_df, "sankey")
    unusable_df = parsed_df.where(~F.col("usable"))
    tables = {
        "findings": dashboard.report_findings(reports_df),
        "kpi_deltas": dashboard.kpi_deltas(reports_df),
        "funnel_shares": dashboard.funnel_shares(reports_df),
        "source_shares": dashboard.source_share(reports_df),
        "spend_cards_and_captions": dashboard.spend_cards_and_captions(reports_df),
        "flow_nodes": flow.flow_nodes(matrices_df),
        "flow_edges": flow.flow_edges(matrices_df),
        **{
            name: dashboard.explode_list_section(reports_df, section)
            for name, section in _LIST_TABLES.items()
        },
        "unusable_documents": unusable_df.select(
            "document_id", "site_id", "published_at", "reason"
        ),
    }
    return replace_tables(tables, output_dir)


def consolidate_site_reports(documents_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the `all_sites` table, skipping unusable and undated documents."""
    reports_df = usable_reports(documents_df, ["today_lbl", "hoy", "funnel", "meta"])
    return replace_table(
        dashboard.consolidate_sites(reports_df), output_dir, "all_sites"
    )
