"""Tests for loading published reports and building the dashboard. All documents are synthetic."""

from __future__ import annotations

from leadflow.jobs.dashboard import build_dashboard, load_reports
from leadflow.operators import dashboard
from leadflow.schemas import FLOW_COUNTS, REPORT
from leadflow.sources.published_reports import parse_reports
from tests.support import assert_rows_equal, at, make_report_body, table


def documents(spark, bodies):
    rows = (
        {"document_id": n, "site_id": 1, "published_at": at("2024-03-22"), "body": text}
        for n, text in enumerate(bodies)
    )
    return table(spark, "report_documents", rows)


def test_unusable_documents_have_rejection_reason(spark):
    reasons = {
        make_report_body(): None,
        make_report_body(hoy={"leads": "many"}, hot=3): None,
        None: "empty body",
        make_report_body()[:-1]: "not a JSON object",
        "<html>": "not a JSON object",
        make_report_body(funnel=[]): "no section funnel",
        make_report_body(daily={}): "no section daily",
        make_report_body(ayer=None): "no section ayer",
    }
    parsed = parse_reports(documents(spark, reasons)).select(
        "document_id", "usable", "reason"
    )
    assert_rows_equal(
        parsed, [(n, not reason, reason) for n, reason in enumerate(reasons.values())]
    )


def test_legacy_reports_are_stored_with_full_schema_and_defaults(spark, tmp_path):
    load_reports(
        documents(
            spark, [make_report_body(fuentes=[None]), make_report_body(meta={}), ""]
        ),
        str(tmp_path),
    )
    stored = spark.read.parquet(str(tmp_path / "reports" / "usable=true")).orderBy(
        "document_id"
    )
    legacy, newer = (row.asDict(recursive=True) for row in stored.collect())
    assert set(REPORT.names) <= set(legacy)
    assert legacy["hot"] == {"p50": 0, "p70": 0}
    assert legacy["fuentes"] == [
        {"fuente": None, "mtd": 0, "act": 0, "ventas": 0, "total": 0}
    ]
    assert (legacy["sankey"], legacy["detalle_ventas"], legacy["meta"]) == (
        [],
        [],
        None,
    )
    assert newer["meta"] == {
        "spend": 0,
        "updated": None,
        "leads": 0,
        "cpl": 0,
        "auto": False,
    }


def test_unparseable_report_date_is_null(spark):
    labels = ["29/02/2024", "30/02/2024", "2024-02-29", "29/02/2024 10:00", "", None]
    parsed = parse_reports(
        documents(spark, [make_report_body(today_lbl=label) for label in labels])
    )
    dated_reports = dashboard.summarize_reports(parsed).where("report_date IS NOT NULL")
    assert_rows_equal(
        dated_reports.selectExpr("document_id", "string(report_date)"),
        [(0, "2024-02-29")],
    )


def test_kpi_deltas_use_rounded_percent_change(spark):
    cases = [
        ("leads", 9, 8, 13, "up", "good"),
        ("leads", 7, 8, -12, "down", "bad"),
        ("abandono", 7, 8, -12, "down", "good"),
        ("abandono", 63, 40, 57, "up", "bad"),
        ("leads", 999, 1000, 0, "flat", "neutral"),
        ("abandono", 3, 0, None, "new", "good"),
        ("llamadas", -2, 0, None, "flat", "neutral"),
    ]
    bodies = [
        make_report_body(hoy={metric: cur}, ayer={metric: prev})
        for metric, cur, prev, *_ in cases
    ]
    deltas = dashboard.kpi_deltas(parse_reports(documents(spark, bodies)))
    assert_rows_equal(deltas.where("cur <> 0").drop("document_id", "scope"), cases)


def test_job_preserves_list_order_quarantines_invalid_documents_and_overwrites_tables(
    spark, tmp_path
):
    build_dashboard(
        documents(spark, [make_report_body(), make_report_body(), make_report_body()]),
        str(tmp_path),
    )
    body_with_lists = make_report_body(
        fuentes=[{"fuente": "voice", "total": 1}, {"fuente": "meta_ad", "total": 3}],
        daily=[{"lbl": "31/12"}, {"lbl": "01/01"}],
        detalle_nuevos=[{"ref": "9"}, {"ref": "2"}],
        detalle_ventas=[{"ref": "-"}, {"ref": "-"}],
    )
    tables = build_dashboard(documents(spark, [body_with_lists, "{"]), str(tmp_path))
    assert all((tmp_path / name).is_dir() for name in tables)
    assert_rows_equal(
        tables["findings"].select("document_id", "paid_share", "shown"), [(0, 75, 2)]
    )
    assert_rows_equal(
        tables["sources"].select("position", "fuente"), [(1, "voice"), (2, "meta_ad")]
    )
    assert_rows_equal(
        tables["trend"].select("position", "lbl"), [(1, "31/12"), (2, "01/01")]
    )
    assert_rows_equal(
        tables["new_leads"].select("position", "ref"), [(1, "9"), (2, "2")]
    )
    assert_rows_equal(
        tables["handoffs"].select("position", "ref"), [(1, "-"), (2, "-")]
    )
    assert_rows_equal(
        tables["unusable_documents"].select("reason"), [("not a JSON object",)]
    )


def test_cost_per_lead_audit_has_one_cent_tolerance(spark):
    costs = [
        (10, 1.01),
        (10, 0.99),
        (100, 10.01),
        (10, 1.010001),
        (10, 1e300),
        (1e300, 1),
    ]
    bodies = [
        make_report_body(meta={"spend": spend, "leads": 10, "cpl": cpl})
        for spend, cpl in costs
    ]
    problems = dashboard.audit_reports(parse_reports(documents(spark, bodies)))
    assert_rows_equal(problems.drop("site_id"), [(3, "cpl"), (4, "cpl"), (5, "cpl")])


def test_extreme_values_do_not_raise_overflow_errors(spark, tmp_path):
    max_long = 2**63 - 1
    extreme_body = make_report_body(
        today_lbl="22/03/2024",
        hoy={"leads": max_long},
        ayer={"leads": -max_long},
        funnel={"leads": 1, "activos": max_long, "abandono": max_long},
        fuentes=[{"fuente": "meta_ad", "total": max_long}, {"total": 1}],
        sankey=[dict.fromkeys(FLOW_COUNTS, max_long)] * 2,
        meta={"spend": 1e300, "leads": max_long, "cpl": 1},
    )
    tables = build_dashboard(
        documents(spark, [extreme_body, make_report_body()]), str(tmp_path)
    )
    assert_rows_equal(
        tables["findings"].select("paid_share", "called"), [(100, None), (0, 0)]
    )
    assert_rows_equal(tables["kpi_deltas"].where("cur <> 0").select("pct"), [(-200,)])
    parsed = parse_reports(documents(spark, [extreme_body]))
    problems = dashboard.audit_reports(parsed).select("problem")
    assert_rows_equal(
        problems, [("source_totals",), ("classes",), ("ai_split",), ("cpl",)]
    )
    assert_rows_equal(
        dashboard.consolidate_sites(parsed).select("activos", "cpl"), [(max_long, 0)]
    )
