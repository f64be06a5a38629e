"""Tests for report sections using handcrafted leads, and for invariants across sections."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from leadflow import ReportClock
from leadflow.operators import flow, funnel, kpis, trends, worklists
from leadflow.operators.cleaning import prepare_leads
from leadflow.operators.rollup import lead_rollup, rollup_facts
from leadflow.plans.inputs import clean_leads
from tests.support import (
    CLOCK,
    assert_rows_equal,
    at,
    lead,
    make_prepared_leads,
    table,
    collect_sorted_rows,
)


def test_day_starts_at_local_midnight(spark):
    timestamps = [
        "2024-03-22 04:59:59.999999",
        "2024-03-22 05:00",
        "2024-03-23 04:59:59",
    ]
    leads_df = make_prepared_leads(
        spark, (lead(n, first_contact_at=at(ts)) for n, ts in enumerate(timestamps))
    )
    daily_df = kpis.day_over_day(leads_df, CLOCK).select("period", "leads")
    assert_rows_equal(daily_df, [("hoy", 2), ("ayer", 1)])


def test_period_boundaries_use_report_clock_and_time_zone(spark):
    clock = ReportClock(at("2023-12-31 23:30"), "Europe/Madrid")
    timestamps = ["2023-12-31 23:00", "2023-12-31 22:59", "2023-12-01 12:00"]
    rows = [lead(n, first_contact_at=at(ts)) for n, ts in enumerate(timestamps)]
    raw_df = table(spark, "lead_report", rows)
    row = kpis.headline_kpis(prepare_leads(raw_df, clock.zone), clock).first()
    assert (row.l_hoy, row.l_ayer, row.l_mtd, row.l_pm, row.l_pm_mtd) == (1, 1, 1, 2, 1)
    assert (row.today_lbl, row.mes_act, row.mes_ant) == (
        "01/01/2024",
        "01/2024",
        "12/2023",
    )


def test_future_and_undated_leads_count_only_in_unbounded_periods(spark):
    future_lead = lead(1, first_contact_at=at("2025-03-22 12:00"))
    leads_df = make_prepared_leads(
        spark, [future_lead, lead(2, first_contact_at=None), lead(3)]
    )
    assert kpis.headline_kpis(leads_df, CLOCK).first().l_mtd == 1
    assert_rows_equal(
        funnel.source_breakdown(leads_df, CLOCK).select("mtd", "total"), [(2, 3)]
    )
    assert flow.flow_matrix(leads_df, CLOCK).first().total == 2
    assert_rows_equal(
        trends.daily_trend(leads_df, CLOCK),
        [(date(2024, 3, 22), "22/03", 1, 0), (date(2025, 3, 22), "22/03", 1, 0)],
    )


def test_won_lead_counts_as_abandoned_in_flow_but_not_in_funnel(spark):
    leads_df = make_prepared_leads(
        spark, [lead(1, disposition="won", odoo_won=True), lead(2, disposition="")]
    )
    assert_rows_equal(funnel.funnel_totals(leads_df), [(2, 0, 0, 0, 0, 1, 0, 0)])
    assert flow.flow_matrix(leads_df, CLOCK).first().ai_aband == 2


def test_downstream_flow_edges_exclude_null_handoffs_and_negative_counters(spark):
    rows = [
        lead(1, outbound_call_count=1, was_handed_off=None),
        lead(2, outbound_call_count=None, was_handed_off=True),
        lead(3, outbound_call_count=-1),
    ]
    edges_df = flow.flow_edges(
        flow.flow_matrix(make_prepared_leads(spark, rows), CLOCK)
    ).drop("fuente")
    expected = [
        ("src", "ai", 3),
        ("ai", "activo", 3),
        ("activo", "call", 1),
        ("activo", "chat", 1),
    ]
    assert_rows_equal(edges_df, [*expected, ("chat", "cer", 1)])


def test_probabilities_are_displayed_rounded_but_compared_unrounded(spark):
    probabilities = {
        "none": None,
        "zero": 0.0,
        "below": -0.5,
        "nearly": 49.5,
        "hot": 50.0,
    }
    rows = [
        lead(n, odoo_lead_id=name, odoo_probability=probability)
        for n, (name, probability) in enumerate(probabilities.items())
    ]
    leads_df = make_prepared_leads(spark, rows)
    assert_rows_equal(
        worklists.new_leads_today(leads_df, CLOCK).select("position", "ref", "prob"),
        [
            (1, "hot", 50),
            (2, "nearly", 50),
            (3, "zero", 0),
            (4, "below", -1),
            (5, "none", 0),
        ],
    )
    assert funnel.hot_leads(leads_df, (0, 50)).first().asDict() == {"p0": 3, "p50": 1}


def test_recent_handoffs_breaks_ties_at_limit_by_lowest_id(spark):
    rows = [lead(n, was_handed_off=True, odoo_lead_id=str(n)) for n in range(81, 0, -1)]
    handoffs_df = worklists.recent_handoffs(make_prepared_leads(spark, rows)).select(
        "position", "ref"
    )
    assert_rows_equal(handoffs_df, [(n, str(n)) for n in range(1, 81)])


@pytest.mark.parametrize(
    "section",
    [
        kpis.headline_kpis,
        trends.daily_trend,
        funnel.source_breakdown,
        flow.source_flow_matrix,
        lambda facts_df, clock: funnel.funnel_totals(facts_df),
    ],
)
def test_rollup_metrics_match_lead_level_metrics(spark, odd_dir, section):
    leads_df = clean_leads(spark, odd_dir)
    assert_rows_equal(
        section(rollup_facts(lead_rollup(leads_df)), CLOCK),
        collect_sorted_rows(section(leads_df, CLOCK)),
    )


def test_totals_reconcile_across_sections(spark, odd_dir):
    leads_df = clean_leads(spark, odd_dir)
    totals = funnel.funnel_totals(leads_df).first()
    matrix_rows = flow.flow_matrix(leads_df, CLOCK).collect()
    weekly_lead_count = (
        trends.daily_trend(leads_df, CLOCK, days=7).agg(F.sum("leads")).first()[0]
    )
    assert (
        sum(row.total for row in funnel.source_breakdown(leads_df, CLOCK).collect())
        == totals.leads
    )
    assert totals.activos + totals.abandono + totals.duplicado <= totals.leads
    assert sum(row.total for row in matrix_rows) == weekly_lead_count
    for row in matrix_rows:
        assert row.ai + row.sin_ai == row.total
        assert row.ai_activo + row.ai_aband + row.ai_dup == row.ai
