"""Tests for historical queries over the change feed, using hand-written change records."""

from __future__ import annotations

from datetime import date

from leadflow.jobs.quality import write_status_history
from leadflow.operators import history
from tests.support import assert_rows_equal, at, make_change, table


def test_versions_close_on_status_change_or_delete(spark, tmp_path):
    changes = [
        make_change(1, 1, "2024-03-01", "insert"),
        make_change(2, 1, "2024-03-02", conversation_count=9),
        make_change(3, 1, "2024-03-03", odoo_stage="New"),
        make_change(4, 1, "2024-03-03"),
        make_change(5, 1, "2024-03-05", "delete"),
        make_change(6, 1, "2024-03-06", "insert"),
    ]
    write_status_history(
        table(spark, "lead_changes", [make_change(9, 2, "2024-03-01")]), str(tmp_path)
    )
    versions = write_status_history(
        table(spark, "lead_changes", changes * 2), str(tmp_path)
    )
    assert_rows_equal(
        versions.selectExpr(
            "version", "odoo_stage", "day(valid_from)", "day(valid_to)"
        ),
        [(1, None, 1, 3), (2, "New", 3, 3), (3, None, 3, 5), (4, None, 6, None)],
    )


def test_funnel_as_of_runs_includes_changes_up_to_run_time(spark):
    changes = [
        make_change(1, 1, "2023-01-01", "insert"),
        make_change(2, 1, "2024-03-02 15:00", was_handed_off=True),
        make_change(3, 1, "2024-03-04", customer_name="Test"),
        make_change(4, 2, "2024-04-01", "insert"),
    ]
    run_times = [
        "2024-03-02 14:59",
        "2024-03-02 15:00",
        "2024-03-02 15:00",
        "2024-03-09",
    ]
    runs = [
        {"run_id": run_id, "run_at": at(time)} for run_id, time in enumerate(run_times)
    ]
    funnels = history.funnel_as_it_stood(
        table(spark, "lead_changes", changes), table(spark, "report_runs", runs)
    )
    expected = [(0, 1, 0), (1, 1, 1), (2, 1, 1), (3, 0, 0)]
    assert_rows_equal(funnels.select("run_id", "leads", "ventas"), expected)


def test_changes_after_local_midnight_restate_daily_figures(spark):
    changes = [
        make_change(1, 1, "2024-03-01 20:00", "insert"),
        make_change(2, 1, "2024-03-02 04:59", was_handed_off=True),
        make_change(3, 1, "2024-03-02 05:00", "delete"),
        make_change(4, 2, "2024-03-01 20:00"),
    ]
    restated = history.restated_daily_figures(table(spark, "lead_changes", changes))
    assert_rows_equal(restated, [(date(2024, 3, 1), 1, 1, 1, 0, 0, 0, 0, 0)])


def test_stage_duration_is_measured_between_stage_entries(spark):
    stage_by_hour = {0: "New", 1: "New", 2: None, 3: "Visit", 4: "New", 10: "Visit"}
    changes = [
        make_change(hour, 1, f"2024-03-10 {hour:02}:00", odoo_stage=stage)
        for hour, stage in stage_by_hour.items()
    ]
    transitions = history.stage_transitions(table(spark, "lead_changes", changes))
    assert_rows_equal(
        transitions,
        [("New", "Visit", 2, 1, 4.5, 4.5), ("Visit", "New", 1, 1, 1.0, 1.0)],
    )


def test_recent_cohort_is_not_eligible_for_long_horizons(spark):
    changes = [
        make_change(1, 1, "2024-03-04 04:00", "insert"),
        make_change(2, 1, "2024-03-07 04:00", was_handed_off=True),
    ]
    curve = history.cohort_handoff_curve(
        table(spark, "lead_changes", changes), (1, 3, 7)
    )
    monday = date(2024, 2, 26)
    assert_rows_equal(
        curve, [(monday, 1, 1, 0, 0.0), (monday, 3, 1, 1, 1.0), (monday, 7, 0, 0, None)]
    )
