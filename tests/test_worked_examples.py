"""Query tests with hand-computed expected results, covering error-prone boundary conditions.

All people, numbers and documents are synthetic.
"""

from __future__ import annotations

from datetime import date

import pytest

from leadflow.plans.catalog import named_queries
from tests.support import (
    assert_rows_equal,
    at,
    make_change,
    make_document,
    lead,
    make_reply,
    touch,
    write_tables,
)

EXTRACT = "2024-03-22 15:00"
JUST_AFTER = "2024-03-22 15:00:00.000001"


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, **tables):
        return named_queries()[name](spark, write_tables(tmp_path, **tables))

    return run_query


def make_campaign(campaign_id, source="meta_ad", **values):
    return {"campaign_id": campaign_id, "source": source, **values}


def test_funnel_shares_divide_before_scaling_and_are_not_capped(query):
    funnels = [
        dict(leads=40, activos=23, ventas=41, abandono=1),
        dict(leads=-5, ganados=5),
    ]
    documents = [make_document(n, funnel=funnel) for n, funnel in enumerate(funnels)]
    assert_rows_equal(
        query("funnel_shares", report_documents=documents).where("value <> 0"),
        [
            (0, 1, "leads", 40, 100),
            (0, 2, "activos", 23, 57),
            (0, 3, "ventas", 41, 102),
            (0, 5, "abandono", 1, 3),
            (1, 1, "leads", -5, 0),
            (1, 4, "ganados", 5, 0),
        ],
    )


def test_source_shares_divide_by_sum_of_sources_or_one_when_sum_is_zero(query):
    duplicate_sources = [
        {"fuente": "ads", "total": 1},
        {"fuente": "ads", "total": 7},
        {},
    ]
    zero_sum_sources = [{"fuente": "a", "total": 2}, {"fuente": "b", "total": -2}]
    documents = [
        make_document(1, fuentes=duplicate_sources, funnel={"leads": 100}),
        make_document(2, fuentes=zero_sum_sources),
    ]
    assert_rows_equal(
        query("source_share", report_documents=documents),
        [
            (1, 1, "ads", 1, 13),
            (1, 2, "ads", 7, 88),
            (1, 3, None, 0, 0),
            (2, 1, "a", 2, 200),
            (2, 2, "b", -2, -200),
        ],
    )


def test_flow_nodes_sum_inflows_and_keep_original_source_positions(query):
    counts = dict(
        total=9, ai=4, ai_activo=1, sinai_activo=2, call=7, ai_dup=1, sinai_dup=-1
    )
    sankey = [{"fuente": "empty", "total": 0, "ai": 5}, {"fuente": "voice", **counts}]
    assert_rows_equal(
        query("flow_nodes", report_documents=[make_document(1, sankey=sankey)]).drop(
            "document_id"
        ),
        [
            (2, "voice", "src", "voice", 9),
            (2, "voice", "ai", "Atendido AI", 4),
            (2, "voice", "activo", "Activo", 3),
            (2, "voice", "call", "Llamada humana", 7),
        ],
    )


def test_key_findings_combine_all_time_and_seven_day_metrics(query):
    called_and_handed_off = {"outbound_call_count": 1, "was_handed_off": True}
    leads = [
        lead(1, first_contact_at=at("2024-03-16 05:00"), **called_and_handed_off),
        lead(2, first_contact_at=at("2024-03-16 04:59:59"), **called_and_handed_off),
        lead(3, outbound_call_count=-1, was_handed_off=True, odoo_probability=69.9),
        lead(4, outbound_call_count=None, was_handed_off=True),
        lead(5, disposition="spam", odoo_probability=70.0, **called_and_handed_off),
        lead(6, disposition="won", source="Meta_Ad"),
        lead(7, disposition="lost", source=None, odoo_won=True),
        lead(8, source="voice", odoo_probability=49.6),
        lead(9, customer_name="Test"),
    ]
    result_df = query(
        "key_findings",
        lead_report=leads,
        ad_campaigns=[make_campaign(1, fallback_spend=10.03)],
    )
    assert_rows_equal(result_df, [(63, 5, 1, 2, 13, 2, 1, 2.01, 1)])


def test_cost_history_skips_failures_and_fallbacks_and_uses_inclusive_cutoff(query):
    runs = [{"run_id": day, "run_at": at(f"2024-03-0{day}")} for day in (1, 2, 3)]
    first_contact_times = [at("2024-03-02"), at("2024-03-02 00:00:01"), None]
    result_df = query(
        "cost_per_lead_history",
        report_runs=runs,
        ad_campaigns=[make_campaign(1), make_campaign(2, fallback_spend=99.0)],
        spend_replies=[
            make_reply(2, 1, "2024-03-02", "0.05"),
            make_reply(1, 1, "2024-03-02", "8"),
            make_reply(3, 1, "2024-03-03", None),
        ],
        lead_report=[
            lead(n, first_contact_at=ts) for n, ts in enumerate(first_contact_times)
        ],
    )
    assert_rows_equal(
        result_df.drop("source"),
        [(1, 0.0, 0, 0.0), (2, 0.05, 1, 0.05), (3, 0.05, 2, 0.03)],
    )


def test_lead_is_attributed_to_first_touch_with_known_campaign(query):
    result_df = query(
        "campaign_cost_per_outcome",
        ad_campaigns=[make_campaign(1, fallback_spend=0.05), make_campaign(2, None)],
        lead_report=[lead(1, was_handed_off=True), lead(2, source="voice"), lead(3)],
        lead_touches=[
            touch(1, 1, "chat", "2024-03-01", campaign_id=99),
            touch(3, 1, "chat", "2024-03-02", campaign_id=2),
            touch(2, 1, "sms", "2024-03-02", campaign_id=1),
            touch(4, 2, "chat", EXTRACT, campaign_id=1),
            touch(5, 3, "chat", JUST_AFTER, campaign_id=2),
        ],
    )
    assert_rows_equal(
        result_df, [(1, "meta_ad", 0.05, 2, 1, 0, 0.03, 0.05, 0), (2, None, *[0] * 7)]
    )


def test_ad_chats_fall_into_exactly_one_attribution_category(query):
    chats = [
        touch(n, lead_id, "chat", JUST_AFTER, campaign_id=1)
        for n, lead_id in enumerate([1, 1, 2, 3, 4, 9, None])
    ]
    ignored_touches = [
        touch(20, 1, "outbound_call", EXTRACT, campaign_id=1),
        touch(21, 1, "chat", EXTRACT, campaign_id=2),
    ]
    result_df = query(
        "ad_attribution_check",
        ad_campaigns=[make_campaign(1), make_campaign(2, None)],
        lead_report=[
            lead(1),
            lead(2, source=None),
            lead(3, source="Meta_Ad"),
            lead(4, contact_key=None),
        ],
        lead_touches=[*chats, chats[0], *ignored_touches],
    )
    assert_rows_equal(result_df, [("meta_ad", 7, 2, 1, 2, 2, 1)])


def test_activity_counters_are_reconciled_with_touches_up_to_extract_time(query):
    chat = touch(1, 1, "chat", EXTRACT)
    result_df = query(
        "reconcile_activity_counters",
        lead_report=[
            lead(1),
            lead(2),
            lead(3, conversation_count=None, outbound_call_count=None),
        ],
        lead_touches=[
            *[chat, chat, touch(2, 1, "inbound_call", EXTRACT)],
            touch(3, 2, "chat", JUST_AFTER),
            touch(4, 3, "outbound_call", EXTRACT),
        ],
    )
    assert_rows_equal(result_df, [(2, 1, 0, 0, 0), (3, 0, 0, 0, 1)])


def test_lead_table_is_reconciled_with_latest_change_as_of_extract_time(query):
    result_df = query(
        "reconcile_feed_with_table",
        lead_report=[lead(1), lead(2), lead(3), lead(5)],
        lead_changes=[
            *[make_change(1, 1, EXTRACT), make_change(2, 1, JUST_AFTER, "delete")],
            *[make_change(4, 2, EXTRACT, "delete"), make_change(3, 2, EXTRACT)],
            make_change(5, 3, EXTRACT, odoo_stage="", source=None),
            make_change(6, 4, EXTRACT, customer_name="Test"),
            make_change(7, 6, EXTRACT, "delete"),
        ],
    )
    assert_rows_equal(
        result_df,
        [
            (2, 4, "not_deleted", None),
            (3, 5, "values_differ", "source,odoo_stage"),
            (4, 6, "missing_in_table", None),
        ],
    )


LEADS_WITH_EMBEDDED_PII = [
    lead(1, customer_name=" Ana Luz ", odoo_stage="met ANA LUZ"),
    lead(2, customer_name=" Al Luz ", odoo_stage="met Al Luz "),
    lead(3, customer_name="Óscar Paz", odoo_stage="óscar paz"),
    lead(4, customer_email="a.b@x.example", odoo_stage="aXb@x.example, met Ana Luz"),
    lead(5, customer_phone="+999 555 123 4567", odoo_stage="call (555) 12-34-567"),
    lead(6, customer_phone="+999 555 123 4567", odoo_stage="123 of 4567"),
]


def test_leak_audit_flags_literal_match_of_own_pii_with_at_least_seven_characters(
    query,
):
    result_df = query("privacy_leak_audit", lead_report=LEADS_WITH_EMBEDDED_PII)
    assert_rows_equal(result_df, [(1, "odoo_stage", "customer_name")])


def test_redaction_also_masks_reformatted_phone_numbers(query):
    redacted_df = query(
        "redacted_lead_detail", lead_report=LEADS_WITH_EMBEDDED_PII
    ).where("etapa = '(oculto)'")
    assert_rows_equal(redacted_df.select("lead_id"), [(1,), (5,)])


def test_missed_refreshes_are_local_date_gaps_between_valid_reports(query):
    valid_report_times = ["2024-03-02 04:59", "2024-03-04 05:00", "2024-03-05 12:00"]
    malformed_report_times = [
        "2024-02-20",
        "2024-03-02 05:00",
        "2024-03-04 04:59",
        "2024-03-04 06:00",
        "2024-03-09",
    ]
    documents = [
        make_document(n, published=ts) for n, ts in enumerate(valid_report_times)
    ]
    documents += [
        make_document(9 + n, published=ts) | {"body": "{"}
        for n, ts in enumerate(malformed_report_times)
    ]
    result_df = query("missed_refreshes", report_documents=documents)
    assert_rows_equal(result_df, [(1, date(2024, 3, 2), date(2024, 3, 3), 2, 2)])


def test_ai_rates_weight_only_month_source_groups_with_both_ai_and_non_ai_leads(query):
    february_contact = {"first_contact_at": at("2024-03-01 04:59")}
    leads = [
        *[
            lead(1, was_handed_off=True),
            lead(2),
            lead(3),
            lead(4, ai_handled=None, disposition="spam"),
        ],
        lead(5, was_handed_off=True, **february_contact),
        lead(6, ai_handled=False, odoo_won=True, **february_contact),
        lead(7, source="voice", was_handed_off=True),
        lead(8, ai_handled=False, first_contact_at=None),
    ]
    assert_rows_equal(
        query("ai_handling_comparison", lead_report=leads),
        [
            ("ventas", 6, (4 / 3 + 2) / 6, 0),
            ("abandono", 6, 0, 4 / 6),
            ("ganados", 6, 0, 2 / 6),
        ],
    )


def test_scorecard_computes_expected_wins_from_open_leads_only(query):
    lead_overrides = [
        {"odoo_probability": 50.0},
        {"odoo_probability": 120.0, "odoo_salesperson": ""},
        {"odoo_probability": 90.0, "odoo_won": True},
        {"odoo_probability": 90.0, "disposition": ""},
        {"odoo_salesperson": "Desk", "disposition": "won"},
    ]
    leads = [
        lead(n, was_handed_off=True, **values)
        for n, values in enumerate(lead_overrides)
    ]
    assert_rows_equal(
        query(
            "closer_scorecard", lead_report=[*leads, lead(9, odoo_salesperson="Desk")]
        ),
        [("(sin asignar)", 4, 1, 0.25, 2, 2, 1.7), ("Desk", 1, 0, 0, 0, 0, 0)],
    )


def test_aging_bucket_upper_bound_is_exclusive(query):
    leads = [
        lead(1, last_activity_at=at("2024-03-21 15:00:01"), outbound_call_count=-1),
        lead(2, last_activity_at=at("2024-03-25"), outbound_call_count=None),
        lead(3, last_activity_at=at("2024-03-21 15:00"), odoo_probability=50.0),
        lead(4, last_activity_at=None, first_contact_at=at("2024-03-01 15:00")),
        lead(5, last_activity_at=None, first_contact_at=None),
        lead(6, odoo_won=True),
    ]
    assert_rows_equal(
        query("active_lead_aging", lead_report=leads).drop("fuente", "etapa"),
        [
            ("under_1d", 2, 1, 0),
            ("under_7d", 1, 1, 1),
            ("older", 1, 1, 0),
            ("unknown", 1, 1, 0),
        ],
    )


def test_volume_anomaly_requires_factor_of_two_and_difference_of_three_leads(query):
    thursdays = ["2024-02-29", "2024-03-07", "2024-03-14", "2024-03-21"]
    counts_by_source = {
        "doubled": (3, 9, 2, 6),
        "halved": (6, 6, 0, 3),
        "few": (2, 2, 2, 4),
        "close": (4, 4, 4, 7),
    }
    lead_overrides = [
        {"source": source, "first_contact_at": at(f"{day} 12:00")}
        for source, thursday_counts in counts_by_source.items()
        for day, count in zip(thursdays, thursday_counts, strict=True)
        for _ in range(count)
    ]
    result_df = query(
        "daily_volume_anomalies",
        lead_report=[lead(n, **row) for n, row in enumerate(lead_overrides)],
    )
    last_thursday_df = result_df.where("d = '2024-03-21'").drop("d")
    assert_rows_equal(
        last_thursday_df, [("doubled", 6, 3, "spike"), ("halved", 3, 6, "drop")]
    )


def test_talk_time_counts_only_answered_outbound_calls(query):
    answered_call = touch(
        1, 1, "outbound_call", "2024-03-02 04:59", outcome="answered", duration_s=60
    )
    touches = [
        *[answered_call, answered_call],
        touch(
            2,
            1,
            "outbound_call",
            "2024-03-01 05:00",
            outcome="voicemail",
            duration_s=20,
        ),
        touch(
            3, 2, "inbound_call", "2024-03-01 12:00", outcome="answered", duration_s=300
        ),
        touch(4, 2, "chat", "2024-03-02 05:00", agent=""),
        touch(5, 3, "chat", "2024-03-01 12:00"),
    ]
    leads = [lead(1), lead(2), lead(3, customer_name="Test")]
    assert_rows_equal(
        query("agent_daily_activity", lead_report=leads, lead_touches=touches),
        [
            (date(2024, 3, 1), "(sin asignar)", 3, 2, 0, 2, 1, 60),
            (date(2024, 3, 2), "", 1, 1, 1, 0, 0, 0),
        ],
    )


def test_site_daily_series_uses_latest_and_earliest_report_per_day(query):
    def make_daily_trend(**leads_by_day):
        return [
            {"lbl": f"{day[1:]}/03", "leads": count, "ventas": 1}
            for day, count in leads_by_day.items()
        ]

    documents = [
        make_document(
            2,
            published="2024-03-21",
            today_lbl="21/03/2024",
            daily=make_daily_trend(d19=4, d20=5, d21=1),
        ),
        make_document(
            1,
            published="2024-03-22",
            today_lbl="22/03/2024",
            daily=make_daily_trend(d20=6, d21=8, d22=2),
        ),
    ]
    daily_df = query("site_daily_series", report_documents=documents)
    assert daily_df.count() == 21
    assert_rows_equal(
        daily_df.where("d >= '2024-03-19'").drop("site_id"),
        [
            (date(2024, 3, 19), 0, 0, 4, 1, 2),
            (date(2024, 3, 20), 6, 1, 5, 1, 2),
            (date(2024, 3, 21), 8, 1, 8, 1, 1),
        ],
    )


def test_consolidation_forward_fills_missing_days_from_latest_site_report(query):
    def make_site_report(document_id, site_id, day, lead_count, **sections):
        metrics = {"funnel": {"leads": lead_count}, "hoy": {"leads": 1}}
        return make_document(
            document_id, site_id, today_lbl=f"{day}/03/2024", **metrics, **sections
        )

    documents = [
        make_site_report(1, 1, 20, 99),
        make_site_report(2, 1, 20, 10, meta={"spend": 1.005, "leads": 2}),
        make_site_report(3, 2, 21, 5, meta={}),
        make_site_report(4, 1, 22, 12),
        make_site_report(5, 3, 32, 77),
    ]
    columns = [
        "sites",
        "stale_sites",
        "spend_sites",
        "leads_today",
        "leads",
        "spend",
        "cpl",
    ]
    assert_rows_equal(
        query("consolidate_site_reports", report_documents=documents).selectExpr(
            "day(d)", *columns
        ),
        [
            (20, 1, 0, 1, 1, 10, 1.01, 0.51),
            (21, 2, 1, 2, 1, 15, 1.01, 0.51),
            (22, 2, 1, 1, 1, 17, 0, 0),
        ],
    )


def test_empty_spend_section_still_produces_cards(query):
    documents = [
        make_document(1, meta={}, mes_act="03/2024", pm_mtd_leads=4),
        make_document(2, meta=None),
    ]
    assert_rows_equal(
        query("spend_cards_and_captions", report_documents=documents),
        [
            (
                1,
                1,
                None,
                None,
                "03/2024",
                None,
                "",
                0,
                4,
                0,
                True,
                0,
                None,
                0,
                0,
                False,
            ),
            (2, 1, None, None, None, None, "", 0, 0, 0, False, *[None] * 5),
        ],
    )


def handoff(lead_id, when="2024-03-01 10:00", op="insert", **values):
    return make_change(
        lead_id,
        lead_id,
        when,
        op,
        was_handed_off=True,
        odoo_salesperson="Ana",
        **values,
    )


def test_response_time_counts_only_assigned_closer_calls_at_or_after_handoff(query):
    def make_sales_call(call_id, lead_id, staff_id, time):
        call_fields = {"lead_id": lead_id, "occurred_at": at(f"2024-03-01 {time}")}
        return {"call_id": call_id, "staff_id": staff_id, **call_fields}

    result_df = query(
        "closer_response_times",
        staff_directory=[
            {"staff_id": 1, "login": "ana", "crm_name": "Ana"},
            {"staff_id": 2, "crm_name": "Ana"},
            {"staff_id": 3, "login": "bo", "crm_name": "ana"},
        ],
        lead_changes=[*map(handoff, (1, 2, 3, 4)), handoff(5, op="update")],
        sales_calls=[
            make_sales_call(1, 1, 1, "10:00"),
            make_sales_call(2, 2, 1, "09:59"),
            make_sales_call(3, 2, 2, "11:00"),
            make_sales_call(4, 4, 3, "10:05"),
        ],
        lead_touches=[
            touch(1, 3, "outbound_call", "2024-03-01 11:10", agent="ana"),
            touch(2, 4, "chat", "2024-03-01 10:05", agent="ana"),
        ],
    )
    assert_rows_equal(result_df, [("Ana", False, 4, 3, 2, 60.0, 68.0)])


def test_sales_cycle_curve_censors_leads_that_are_no_longer_observed(query):
    exit_changes = [
        make_change(11, 1, "2024-03-02 09:59", odoo_won=True, disposition="won"),
        make_change(12, 2, "2024-03-02 10:00", "delete"),
        make_change(13, 3, "2024-03-03 10:00", disposition="lost"),
        make_change(14, 3, "2024-03-06 10:00", odoo_won=True),
    ]
    assert_rows_equal(
        query(
            "sales_cycle_curve",
            lead_changes=[*map(handoff, (1, 2, 3, 4)), *exit_changes],
        ).drop("fuente"),
        [
            (0, 4, 1, 0, 0, 0.75, 0.25, 0),
            (1, 3, 0, 0, 1, 0.75, 0.25, 0),
            (2, 2, 0, 1, 0, 0.375, 0.25, 0.375),
            (5, 1, 0, 0, 1, 0.375, 0.25, 0.375),
        ],
    )
