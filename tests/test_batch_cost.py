"""Tests that a small micro-batch's shuffle and write volume does not grow with history size."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest

from leadflow.sources.tables import stream_table
from leadflow.streaming.leads import HotLeadAlerts, RecentHandoffs
from leadflow.streaming.spend import CampaignSpend
from leadflow.streaming.touches import (
    ChatsWithoutCallback,
    ContactSessions,
    HourlyActivity,
)
from tests.support import (
    append_input_file,
    at,
    make_change,
    lead,
    make_prepared_leads,
    make_reply,
    settings,
    touch,
)


def days_ago(days: int) -> str:
    return str(at("2024-03-01 10:00") - timedelta(days=days))


def touch_log(size):
    """Return (history, batch). In the history, lead 0 has daily touches and other leads one each."""
    kinds = ("chat", "chat", "chat", "outbound_call")
    history = [touch(n, 0, kinds[n % 4], days_ago(n)) for n in range(size)]
    history += [touch(size + n, n, "chat", days_ago(n)) for n in range(size)]
    return history, [
        touch(-1, 0, "outbound_call", days_ago(0)),
        touch(-2, 1, "chat", days_ago(20)),
        history[5],
    ]


def change_feed(size):
    def make_handoff(change_id, lead_id, days):
        state = {
            "was_handed_off": True,
            "odoo_probability": 90.0,
            "last_activity_at": at(days_ago(days)),
        }
        return make_change(change_id, lead_id, days_ago(days), **state)

    batch = [
        make_handoff(-1, 1, -1),
        make_handoff(-2, 20, -1),
        make_handoff(-3, size, -1),
    ]
    return [make_handoff(n, n, n) for n in range(size)], batch


def reply_log(size):
    """Return (history, batch) of spend replies. Campaign 0 never has a successful reply."""
    history = [make_reply(n, n % 2 * n, days_ago(n), None) for n in range(size)]
    return history, [
        make_reply(-1, 0, days_ago(-1), None),
        make_reply(-2, 1, days_ago(-1), "5"),
    ]


CASES = {
    "hourly": (touch_log, HourlyActivity),
    "callbacks": (touch_log, ChatsWithoutCallback),
    "sessions": (
        touch_log,
        lambda leads, folder: ContactSessions(leads.sparkSession, folder),
    ),
    "handoffs": (
        change_feed,
        lambda leads, folder: RecentHandoffs(leads.sparkSession, folder, limit=5),
    ),
    "alerts": (
        change_feed,
        lambda leads, folder: HotLeadAlerts(leads.sparkSession, folder),
    ),
    "spend": (
        reply_log,
        lambda leads, folder: CampaignSpend(leads.sparkSession, folder),
    ),
}


@contextmanager
def rows_moved(spark, folder: Path) -> Iterator[Counter]:
    """Count the rows that tasks shuffle and write inside the block, using a Spark event log."""
    folder.mkdir()
    jvm = spark._jvm
    context = spark._jsc.sc()
    row_counts = Counter()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "batch",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        context.getConf().set("spark.eventLog.compress", "false"),
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield row_counts
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    (event_log_path,) = folder.rglob("events_*")
    for line in event_log_path.read_text().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            row_counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            row_counts["written"] += metrics["Output Metrics"]["Records Written"]


@pytest.mark.parametrize("name", CASES)
def test_micro_batch_cost_does_not_grow_with_history_size(spark, tmp_path, name):
    make_feed, make_live_table = CASES[name]

    def measure_batch_cost(size: int) -> Counter:
        folder = tmp_path / str(size)
        table = make_live_table(
            make_prepared_leads(spark, map(lead, range(size))), str(folder / "out")
        )

        def ingest(rows):
            append_input_file(folder, table.feed, rows)
            table.catch_up(stream_table(spark, str(folder), table.feed))

        history, batch = make_feed(size)
        ingest(history)
        with rows_moved(spark, folder / "events") as row_counts:
            ingest(batch)
        assert not list(folder.glob("out/progress/state"))
        return row_counts

    # The history is small enough to broadcast, which would hide a full-history join from the metrics.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        baseline_cost = measure_batch_cost(100)
        scaled_cost = measure_batch_cost(1_000)
    assert 0 < baseline_cost["written"] == scaled_cost["written"] <= 20
    assert scaled_cost["shuffled"] <= 1.2 * baseline_cost["shuffled"] < 100
