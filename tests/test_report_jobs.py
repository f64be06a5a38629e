"""Tests for the daily report and summary tables: content, reruns and interrupted runs."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from leadflow import ReportClock
from leadflow.jobs import quality, report
from leadflow.jobs.dashboard import load_reports
from leadflow.operators.dashboard import audit_reports
from leadflow.plans import report as queries
from leadflow.plans.inputs import lead_source
from leadflow.schemas import REPORT
from leadflow.sources.lead_source import LeadSource
from leadflow.sources.published_reports import read_document_files
from leadflow.sources.report_file import read_entries, write_snapshot
from leadflow.storage.files import HadoopFileSystem
from tests.support import (
    CLOCK,
    append_input_file,
    assert_rows_equal,
    at,
    lead,
    make_prepared_leads,
    make_reply,
    settings,
    table,
    collect_sorted_rows,
    write_tables,
)

CAMPAIGN = {
    "campaign_id": 1,
    "source": "meta_ad",
    "fallback_spend": 30.0,
    "fallback_date": date(2024, 1, 17),
}


def run_refresh(spark, tmp_path, rows, clock=CLOCK, **options) -> Path:
    input_dir = tmp_path / f"in-{len(list(tmp_path.glob('in-*')))}"
    source = lead_source(write_tables(input_dir, lead_report=rows))
    return Path(
        report.refresh_report(spark, source, str(tmp_path / "out"), clock, **options)
    )


def test_report_is_nested_json_without_pii(spark, tmp_path):
    # Synthetic customer data.
    contact = {
        "customer_name": "Xilo Quenar",
        "customer_phone": "+999 555 0101",
        "customer_email": "xilo@mail.example",
        "contact_key": "+9995550101",
    }
    rows = [
        lead(1, was_handed_off=True, odoo_stage="Cotización 🌻", **contact),
        lead(2),
    ]
    report_path = run_refresh(
        spark,
        tmp_path,
        rows,
        campaigns=table(spark, "ad_campaigns", [CAMPAIGN]),
        replies=table(
            spark, "spend_replies", [make_reply(1, 1, "2024-03-22 14:00", "12.345")]
        ),
    )
    text = report_path.read_text(encoding="utf-8")
    parsed = json.loads(text)
    assert report_path == tmp_path / "out" / "2024-03-22" / "report.json"
    assert list(parsed) == REPORT.names
    assert parsed["meta"] == dict(
        spend=12.35, updated="22/03/2024", leads=2, cpl=6.18, auto=True
    )
    assert parsed["daily"] == [{"lbl": "22/03", "leads": 2, "ventas": 1}]
    assert "Cotización 🌻" in text and "16/03 – 22/03 (últimos 7 días)" in text
    assert not any(value in text for value in contact.values())

    published_df = read_document_files(spark, str(tmp_path / "out"))
    loaded_df = load_reports(published_df, str(tmp_path / "dashboard"))
    assert [row.funnel.leads for row in loaded_df.collect()] == [2]
    assert audit_reports(loaded_df).isEmpty()


def test_redacts_pii_in_free_text_fields(spark, tmp_path):
    # Synthetic customer name and phone number.
    fields_with_pii = {
        "source": "friend of XILO QUENAR",
        "disposition": "call +9995550101",
    }
    rows = [
        lead(
            1,
            customer_name="Xilo Quenar ",
            contact_key="+9995550101",
            **fields_with_pii,
        ),
        lead(2),
    ]
    text = run_refresh(spark, tmp_path, rows, redact=True).read_text(encoding="utf-8")
    assert not any(value in text for value in fields_with_pii.values())
    assert [row["fuente"] for row in json.loads(text)["fuentes"]] == [
        "(oculto)",
        "meta_ad",
    ]


def test_empty_input_produces_empty_lists_and_omits_spend(spark, tmp_path):
    text = run_refresh(spark, tmp_path, []).read_text(encoding="utf-8")
    assert list(json.loads(text)) == [name for name in REPORT.names if name != "meta"]
    assert text.count("[]") == 5


def test_uses_fallback_spend_without_replies(spark, tmp_path):
    campaigns_df = table(spark, "ad_campaigns", [CAMPAIGN])
    parsed = json.loads(
        run_refresh(spark, tmp_path, [lead(1)], campaigns=campaigns_df).read_bytes()
    )
    assert parsed["meta"] == dict(
        spend=30, updated="17/01/2024", leads=1, cpl=30, auto=False
    )


def test_refresh_succeeds_when_spend_replies_table_is_missing(spark, tmp_path):
    append_input_file(tmp_path, "lead_report", [lead(1)])
    append_input_file(tmp_path, "ad_campaigns", [CAMPAIGN])
    spend_df = queries.refresh_report(spark, str(tmp_path)).where("field = 'spend'")
    assert_rows_equal(spend_df.select("number_value"), [(30,)])


@pytest.mark.parametrize(("kind", "copies"), [("parquet", 0), ("table", 1)])
def test_snapshots_only_mutable_sources(spark, tmp_path, monkeypatch, kind, copies):
    location = lead_source(write_tables(tmp_path, lead_report=[lead(1)])).location
    spark.read.parquet(location).createOrReplaceTempView("live_leads")
    source = LeadSource("live_leads" if kind == "table" else location, kind)
    monkeypatch.setattr(report, "replace_table", MagicMock(wraps=report.replace_table))
    report.refresh_report(spark, source, str(tmp_path / "out"), CLOCK)
    assert report.replace_table.call_count == copies


def test_backfill_does_not_overwrite_latest_report(spark, tmp_path):
    latest_path = run_refresh(spark, tmp_path, [lead(1)])
    run_refresh(spark, tmp_path, [], ReportClock(at("2024-03-21 15:00")))
    assert (tmp_path / "out" / "latest.json").read_bytes() == latest_path.read_bytes()


def test_rerun_atomically_overwrites_only_its_report_date(spark, tmp_path, monkeypatch):
    previous_day_path = run_refresh(
        spark, tmp_path, [lead(1)], ReportClock(at("2024-03-21 15:00"))
    )
    report_path = run_refresh(spark, tmp_path, [lead(1)])
    original_contents = previous_day_path.read_bytes(), report_path.read_bytes()

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(HadoopFileSystem, "publish", raise_interrupted)
        run_refresh(spark, tmp_path, [lead(1), lead(2)])
    assert report_path.read_bytes() == original_contents[1]

    run_refresh(spark, tmp_path, [lead(1), lead(2)])
    assert json.loads(report_path.read_bytes())["funnel"]["leads"] == 2
    assert (
        read_entries(spark, str(report_path))
        .where("section = 'detalle_nuevos'")
        .count()
        == 2
    )
    assert previous_day_path.read_bytes() == original_contents[0]
    assert [path.name for path in report_path.parent.glob("[!.]*")] == ["report.json"]


@pytest.mark.usefixtures("tiny_tasks")
def test_snapshot_round_trip_preserves_order_across_partitions(
    spark, odd_dir, tmp_path
):
    entries_df = queries.report_snapshot(spark, odd_dir)
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "500",
    }
    with settings(spark, small_partition_conf):
        report_path = write_snapshot(entries_df, str(tmp_path))
        actual_rows = collect_sorted_rows(read_entries(spark, report_path))
    assert actual_rows == collect_sorted_rows(entries_df)
    parsed = json.loads(Path(report_path).read_bytes())
    for section, position, text in actual_rows:
        assert json.loads(text) == (
            parsed[section][position - 1] if position else parsed[section]
        )


def test_write_snapshot_returns_entry_count_per_section(spark, odd_dir, tmp_path):
    sections_df = queries.write_snapshot(spark, odd_dir, folder=str(tmp_path)).drop(
        "bytes"
    )
    parsed = json.loads((tmp_path / "report.json").read_bytes())
    expected_counts = {
        key: len(value) if isinstance(value, list) else 1
        for key, value in parsed.items()
    }
    assert_rows_equal(sections_df, expected_counts.items())


def test_write_snapshot_rejects_unknown_sections(spark, tmp_path):
    entries_df = spark.createDataFrame(
        [("extra", 0, "1")], ["section", "position", "json"]
    )
    with pytest.raises(ValueError, match="extra"):
        write_snapshot(entries_df, str(tmp_path))


def test_backfill_overwrites_given_dates_or_fills_only_missing_dates(spark, tmp_path):
    def backfill(lead_count: int, days: list[int], **options):
        first_contact_at = at("2024-03-01 12:00")
        facts_df = make_prepared_leads(
            spark,
            (lead(n, first_contact_at=first_contact_at) for n in range(lead_count)),
        )
        dates_df = spark.createDataFrame(
            [(date(2024, 3, day),) for day in days], "as_of date"
        )
        kpis_df = report.backfill_headline_kpis(
            facts_df, dates_df, str(tmp_path), **options
        )
        return kpis_df.selectExpr("day(as_of)", "l_mtd")

    assert_rows_equal(backfill(1, [1, 2, 2]), [(1, 1), (2, 1)])
    assert_rows_equal(backfill(2, [2]), [(1, 1), (2, 2)])
    assert_rows_equal(
        backfill(3, [1, 2, 3], only_missing=True), [(1, 1), (2, 2), (3, 3)]
    )


def test_fallback_campaigns_are_written_and_logged(spark, tmp_path, caplog):
    campaigns_df = table(
        spark, "ad_campaigns", [CAMPAIGN, CAMPAIGN | {"campaign_id": 2}]
    )
    replies_df = table(
        spark, "spend_replies", [make_reply(1, 2, "2024-03-22 14:00", "10")]
    )
    leads_df = make_prepared_leads(spark, [lead(1)])
    costs_df = report.write_cost_per_lead(
        campaigns_df, replies_df, leads_df, str(tmp_path), CLOCK
    )
    assert_rows_equal(costs_df, [("meta_ad", 40, "22/03/2024", 1, 40, False)])
    fallback_df = spark.read.parquet(str(tmp_path / "fallback_campaigns"))
    assert_rows_equal(fallback_df.select("campaign_id"), [(1,)])
    assert "1 campaigns" in caplog.text


def test_table_overwrite_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    report.write_rollup(
        make_prepared_leads(spark, [lead(1), lead(2, source="voice")]), str(tmp_path)
    )
    rollup_df = report.write_rollup(
        make_prepared_leads(spark, [lead(1)]), str(tmp_path)
    )
    assert_rows_equal(rollup_df.select("fuente", "leads"), [("meta_ad", 1)])
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_writes_quality_failures_per_lead_and_check(spark, tmp_path):
    rows = [
        lead(1, odoo_lead_id="7", conversation_count=-1),
        lead(2, odoo_lead_id="7"),
        lead(3),
    ]
    quality.check_lead_quality(make_prepared_leads(spark, rows), str(tmp_path), CLOCK)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quality_failures")),
        [(1, "negative_counter"), (1, "shared_crm_id"), (2, "shared_crm_id")],
    )
