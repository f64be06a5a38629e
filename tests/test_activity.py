"""Tests for call follow-up metrics, using handwritten touch records."""

from __future__ import annotations

import pytest

from leadflow.operators import activity
from tests.support import (
    CLOCK,
    assert_rows_equal,
    lead,
    make_prepared_leads,
    table,
    touch,
)


def make_outbound_call(
    touch_id: int, lead_id: int, time: str, outcome: str | None = None
) -> dict:
    return touch(
        touch_id, lead_id, "outbound_call", f"2024-03-22 {time}", outcome=outcome
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_wait_time_only_uses_calls_between_first_contact_and_report_time(spark):
    pre_contact_calls = [
        make_outbound_call(100 + minute, 1, f"12:{minute:02}") for minute in range(60)
    ]
    calls = [
        *pre_contact_calls,
        make_outbound_call(1, 1, "13:15"),
        make_outbound_call(2, 2, "13:00"),
        make_outbound_call(3, 3, "15:00:01"),
    ]
    leads = make_prepared_leads(spark, map(lead, (1, 2, 3, 4)))
    touches = table(spark, "lead_touches", calls)
    bands = activity.speed_to_first_call(leads, touches, CLOCK).select(
        "wait_band", "leads"
    )
    assert_rows_equal(bands, [("under_15m", 1), ("under_1h", 1), ("never", 2)])
    friday_8am_row = (5, 8, 4, 0, 0, 0, 2, 2)
    assert_rows_equal(
        activity.follow_up_by_arrival_hour(leads, touches, CLOCK), [friday_8am_row]
    )


def test_returns_one_row_per_attempt_up_to_first_answer(spark, monkeypatch):
    monkeypatch.setattr(activity, "_ATTEMPTS_PER_BLOCK", 4)
    unreached_lead_calls = [make_outbound_call(100 + n, 1, "14:00") for n in range(15)]
    reached_lead_calls = [
        make_outbound_call(n, 2, "13:00", "answered" if n else "busy") for n in range(3)
    ]
    touches = table(
        spark, "lead_touches", unreached_lead_calls + reached_lead_calls * 2
    )
    attempts = activity.call_attempt_yield(
        touches, make_prepared_leads(spark, [lead(1), lead(2)])
    )
    later_attempts = [(attempt, 1, 0, 0.0, 0.5) for attempt in range(3, 16)]
    assert_rows_equal(
        attempts, [(1, 2, 0, 0.0, 0.0), (2, 2, 1, 0.5, 0.5), *later_attempts]
    )
