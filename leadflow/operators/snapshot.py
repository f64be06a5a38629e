"""Assemble the daily report from its sections."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructField, StructType

from leadflow.clock import ReportClock
from leadflow.concurrency import run_concurrently
from leadflow.functions.leads import PAID_SOURCE
from leadflow.functions.measures import (
    FUNNEL_MEASURES,
    HOT_MEASURES,
    total,
    sum_measures,
)
from leadflow.functions.numbers import divide_money, zero_if_null, percent_of_leads
from leadflow.functions.periods import FLOW_DAYS, date_labels, flow_period_label
from leadflow.functions.rows import explode_rows, build_struct
from leadflow.functions.text import to_json_string
from leadflow.functions.times import date_literal
from leadflow.operators.cleaning import classify_flow
from leadflow.operators.flow import flow_matrix
from leadflow.operators.funnel import funnel_totals, number_sources, source_figures
from leadflow.operators.kpis import headline_kpis, period_figures
from leadflow.operators.rollup import lead_rollup, rollup_facts
from leadflow.operators.spend import cost_per_lead
from leadflow.operators.trends import daily_trend
from leadflow.operators.worklists import new_leads_today, recent_handoffs
from leadflow.schemas import REPORT
from leadflow.storage.scratch import checkpoint


def report_snapshot(
    leads: DataFrame,
    resolved_spend: DataFrame,
    clock: ReportClock,
    paid_source: str = PAID_SOURCE,
) -> DataFrame:
    """Build the full report as entries with `section`, `position` and `json` columns.

    List sections have one entry per element, numbered from 1; others have one entry at position 0.
    The list of today's leads is unbounded, so the report is never aggregated into a single row.
    All counts come from one rollup, and only the two worklists rescan the leads.
    """
    facts = rollup_facts(checkpoint(lead_rollup(leads)))
    # Numbering a list eagerly computes its size, so the sections are built concurrently.
    sections = run_concurrently(
        leads.sparkSession,
        [
            lambda: _list_entries(
                number_sources(source_figures(facts, clock)), "fuentes"
            ),
            lambda: _list_entries(number_sources(flow_matrix(facts, clock)), "sankey"),
            lambda: _list_entries(new_leads_today(leads, clock), "detalle_nuevos"),
            lambda: _list_entries(recent_handoffs(leads, clock.zone), "detalle_ventas"),
            lambda: _trend_entries(facts, clock),
            lambda: _headline_entries(facts, clock),
            lambda: _funnel_entries(facts),
            lambda: _spend_entry(
                facts, resolved_spend.where(F.col("source") == paid_source)
            ),
        ],
    )
    return reduce(DataFrame.unionByName, sections)


def flatten_snapshot(entries: DataFrame) -> DataFrame:
    """Flatten report entries to one row per scalar, for comparing two reports value by value.

    `field` is the JSON key, or an empty string for a scalar entry. Numbers go to `number_value`,
    strings and booleans to `text_value`.
    """
    entry_json = F.col("json")
    json_object = F.when(entry_json.startswith("{"), entry_json).otherwise(
        F.concat(F.lit('{"":'), entry_json, F.lit("}"))
    )
    field_values = entries.select(
        "section",
        "position",
        F.explode(F.from_json(json_object, "map<string, string>")).alias(
            "field", "value"
        ),
    )
    is_number = F.concat_ws(".", "section", "field").isin(_numeric_fields())
    return field_values.select(
        "section",
        "position",
        "field",
        F.when(~is_number, F.col("value")).alias("text_value"),
        F.when(is_number, F.col("value").cast("double")).alias("number_value"),
    )


def key_findings(
    facts: DataFrame,
    resolved_spend: DataFrame,
    clock: ReportClock,
    paid_source: str = PAID_SOURCE,
) -> DataFrame:
    """Return one row with the nine metrics for the report's findings, scanning the leads once.

    `called` and `assigned` cover the flow diagram's seven-day window; the rest cover all time.
    """
    is_recent = F.col("d") >= date_literal(clock.days_ago(FLOW_DAYS - 1))
    counts = classify_flow(facts).agg(
        *sum_measures(("leads", "activos", "abandono", "ganados", *HOT_MEASURES)),
        total("leads", F.col("fuente") == paid_source).alias("paid"),
        total("leads", is_recent & (F.col("channel") == "call")).alias("called"),
        total("leads", is_recent & (F.col("closer") == "cer")).alias("assigned"),
    )
    spend = (
        resolved_spend.where(F.col("source") == paid_source)
        .agg(F.sum("spend"))
        .scalar()
    )
    total_leads = F.col("leads")
    paid_leads = F.col("paid")
    return counts.withColumn("spend", zero_if_null(spend)).select(
        percent_of_leads(paid_leads, total_leads).alias("paid_share"),
        "activos",
        "called",
        "assigned",
        percent_of_leads(F.col("abandono"), total_leads).alias("abandon_pct"),
        *HOT_MEASURES,
        divide_money(F.col("spend"), paid_leads).alias("cpl"),
        "ganados",
    )


def _headline_entries(facts: DataFrame, clock: ReportClock) -> DataFrame:
    as_of = date_literal(clock.today)
    sections = {
        "generado_en": F.lit(clock.stamp),
        **date_labels(as_of),
        **{
            name: build_struct(period_figures(name))
            for name in ("hoy", "ayer", "mtd", "pm_full")
        },
        "pm_mtd_leads": period_figures("pm_mtd")["leads"],
        "sankey_periodo": flow_period_label(as_of),
    }
    return _single_entries(headline_kpis(facts, clock), sections)


def _funnel_entries(facts: DataFrame) -> DataFrame:
    sections = {"funnel": F.struct(*FUNNEL_MEASURES), "hot": F.struct(*HOT_MEASURES)}
    return _single_entries(funnel_totals(facts), sections)


def _trend_entries(facts: DataFrame, clock: ReportClock) -> DataFrame:
    # An unpartitioned window is safe here because there is only one row per calendar day.
    position = F.row_number().over(Window.orderBy("d"))
    return _list_entries(
        daily_trend(facts, clock).withColumn("position", position), "daily"
    )


def _spend_entry(facts: DataFrame, resolved_spend: DataFrame) -> DataFrame:
    cost = cost_per_lead(resolved_spend, facts.withColumn("source", F.col("fuente")))
    return _single_entries(cost, {"meta": F.struct(*REPORT["meta"].dataType.names)})


def _numeric_fields() -> list[str]:
    """Return the `section.field` path of each numeric field in the report schema."""
    paths = []
    for section in REPORT:
        section_type = section.dataType
        entry_type = (
            section_type.elementType
            if isinstance(section_type, ArrayType)
            else section_type
        )
        fields = (
            entry_type
            if isinstance(entry_type, StructType)
            else [StructField("", entry_type)]
        )
        numeric_fields = (
            field for field in fields if isinstance(field.dataType, NumericType)
        )
        paths += [f"{section.name}.{field.name}" for field in numeric_fields]
    return paths


def _single_entries(
    summary_row: DataFrame, sections: Mapping[str, Column]
) -> DataFrame:
    return summary_row.select(
        explode_rows(
            {"section": name, "position": 0, "json": to_json_string(value)}
            for name, value in sections.items()
        )
    )


def _list_entries(numbered_rows: DataFrame, section: str) -> DataFrame:
    element = F.struct(*REPORT[section].dataType.elementType.names)
    return numbered_rows.select(
        F.lit(section).alias("section"),
        "position",
        to_json_string(element).alias("json"),
    )
