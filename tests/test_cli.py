"""Tests for the CLI, run in the shared test Spark session."""

from __future__ import annotations

import json

import pytest

from leadflow.cli import main
from leadflow.plans.catalog import named_queries
from leadflow.sources.lead_source import LOCATION_SETTING
from tests.support import assert_matches_sql

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(command: str) -> None:
    main(command.split())


def test_refreshes_report_and_builds_dashboard_tables(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setenv(LOCATION_SETTING, f"{odd_dir}/lead_report.parquet")
    run_cli(
        f"refresh --campaigns {odd_dir}/ad_campaigns.parquet --replies {tmp_path}/none"
        f" --output {tmp_path}/reports --at 2024-03-22T23:00-05:00"
    )
    report = json.loads(
        (tmp_path / "reports" / "2024-03-22" / "report.json").read_bytes()
    )
    assert (report["generado_en"], report["meta"]["auto"]) == (
        "22/03/2024 23:00 (Cancún)",
        False,
    )

    run_cli(
        f"dashboard --documents {tmp_path}/reports --format json --output {tmp_path}/page"
    )
    findings = spark.read.parquet(f"{tmp_path}/page/findings").collect()
    assert [row.activos for row in findings] == [report["funnel"]["activos"]]


def test_nothing_is_written_without_a_lead_source(tmp_path, monkeypatch, capsys):
    monkeypatch.delenv(LOCATION_SETTING, raising=False)
    with pytest.raises(SystemExit, match="2"):
        run_cli(f"refresh --output {tmp_path}")
    assert LOCATION_SETTING in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("name", ["funnel_totals", "lead_rollup"])
def test_named_query_writes_result(spark, odd_dir, tmp_path, name):
    run_cli(f"run {name} --tables {odd_dir} --output {tmp_path} --at 2024-03-22T15:00")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/{name}/result"), odd_dir, name)


def test_time_dependent_query_requires_at_option(odd_dir, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run_cli(f"run headline_kpis --tables {odd_dir} --output {tmp_path}")
    assert "needs --at" in capsys.readouterr().err


def test_list_prints_one_line_per_query(capsys):
    run_cli("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())
