"""Tests that incremental jobs and streaming tables are correct regardless of batching or restarts.

The edge-case rows are shuffled and include duplicates, so every batch has late and redelivered rows.
"""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from leadflow import ReportClock
from leadflow.plans.catalog import named_queries
from leadflow.sources.tables import stream_table
from leadflow.storage.versioned_table import VersionedTable
from leadflow.streaming.leads import CurrentLeads, DailyKpis, RecentHandoffs
from leadflow.streaming.spend import CampaignSpend
from leadflow.streaming.touches import ChatsWithoutCallback, ContactSessions
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    CLOCK,
    append_input_file,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_change,
    lead,
    make_prepared_leads,
    make_reply,
    touch,
    collect_sorted_rows,
    write_tables,
)

QUERIES = named_queries()
STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
RESUMABLE_QUERIES = ["merge_lead_changes", "update_daily_totals", *STREAMING_QUERIES]
FEEDS = ("lead_changes", "lead_touches", "spend_replies")


@pytest.mark.parametrize(
    "name", ["merge_lead_changes", "update_daily_totals", "stream_source_funnel"]
)
def test_next_day_extract_replaces_stored_snapshot(spark, tmp_path, name):
    def run_query(data_dir, as_of, output_subdir):
        return collect_sorted_rows(
            QUERIES[name](
                spark, data_dir, ReportClock(at(as_of)), str(tmp_path / output_subdir)
            )
        )

    first_result = run_query(
        write_tables(tmp_path / "22", lead_report=[lead(1)]), "2024-03-22 15:00", "kept"
    )
    next_day_changes = [
        make_change(1, 2, "2024-03-23 10:00", "insert", source="voice"),
        make_change(2, 1, "2024-03-23 10:00", "delete"),
        make_change(3, 3, "2024-03-23 16:00", "insert", source="organic"),
    ]
    next_day_dir = write_tables(
        tmp_path / "23",
        lead_report=[lead(2, source="voice")],
        lead_changes=next_day_changes,
    )
    second_result = run_query(next_day_dir, "2024-03-23 15:00", "kept")
    assert second_result == run_query(next_day_dir, "2024-03-23 15:00", "fresh")
    assert len(second_result) == 2 and first_result[0] not in second_result


def test_removing_old_versions_does_not_flag_unchanged_totals(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        VersionedTable, "_is_worth_merging", lambda table: table.next_version() > 1
    )
    changes = [make_change(1, 2, "2024-03-23", "insert", source="voice")]
    data_dir = write_tables(
        tmp_path / "in", lead_report=[lead(1)], lead_changes=changes
    )
    QUERIES["update_daily_totals"](spark, data_dir, folder=str(tmp_path / "out"))

    superseded_dirs = list((tmp_path / "out").rglob("*-changes"))
    assert superseded_dirs
    for version_dir in superseded_dirs:
        shutil.rmtree(version_dir)
    totals_df = QUERIES["update_daily_totals"](
        spark, data_dir, folder=str(tmp_path / "out")
    )
    assert_rows_equal(
        totals_df.select("fuente", "leads", "changed"),
        [("meta_ad", 1, False), ("voice", 1, True)],
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that streams one file per micro-batch into a table and returns its result."""

    def process_batches(live_table, *batches):
        for rows in batches:
            append_input_file(tmp_path / "in", live_table.feed, rows)
        stream_df = stream_table(
            spark, str(tmp_path / "in"), live_table.feed, files_per_batch=1
        )
        return live_table.catch_up(stream_df)

    return process_batches


def test_totals_are_correct_after_compaction(spark, tmp_path, feed):
    changes = generate_edge_case_tables(seed=4)["lead_changes"]
    data_dir = write_tables(tmp_path / "in")
    batches = [changes[n::10] for n in range(10)]
    daily_kpis_df = feed(DailyKpis(spark, str(tmp_path / "out"), CLOCK), *batches)
    assert list((tmp_path / "out" / "totals").glob("*-full"))
    assert_matches_sql(daily_kpis_df, data_dir, "stream_daily_kpis")


def test_deleted_lead_is_restored_only_by_newer_change(spark, tmp_path, feed):
    leads = CurrentLeads(spark, str(tmp_path / "out"))
    assert feed(leads, [make_change(5, 1, "2024-03-02", "delete")]).isEmpty()
    assert feed(
        leads, [make_change(4, 1, "2024-03-02")], [make_change(9, 1, "2024-03-01")], []
    ).isEmpty()
    assert_rows_equal(
        feed(leads, [make_change(6, 1, "2024-03-02")]).select("change_id"), [(6,)]
    )


def test_recent_handoffs_refills_to_limit_and_stores_no_pii(spark, tmp_path, feed):
    handoffs = RecentHandoffs(spark, str(tmp_path / "out"), limit=2)
    initial_changes = [
        make_change(n, n, "2024-03-01", was_handed_off=True) for n in (1, 2, 3)
    ]
    assert_rows_equal(
        feed(handoffs, initial_changes).select("position", "lead_id"), [(1, 1), (2, 2)]
    )
    name_change = make_change(
        4, 1, "2024-03-02", was_handed_off=True, customer_name="Test"
    )
    assert_rows_equal(
        feed(handoffs, [name_change]).select("position", "lead_id"), [(1, 2), (2, 3)]
    )
    file_contents = [
        path.read_bytes() for path in (tmp_path / "out").rglob("*.parquet")
    ]
    assert file_contents and not any(
        b"customer_" in data or b"contact_key" in data for data in file_contents
    )


def test_recent_handoffs_reranks_when_last_activity_changes(spark, tmp_path, feed):
    def make_activity_change(change_id, lead_id, day):
        last_activity_at = day and at(f"2024-03-0{day}")
        return make_change(
            change_id,
            lead_id,
            "2024-03-10",
            was_handed_off=True,
            last_activity_at=last_activity_at,
        )

    def apply_and_get_ranked_ids(*changes):
        return [row[1] for row in collect_sorted_rows(feed(handoffs, changes))]

    handoffs = RecentHandoffs(spark, str(tmp_path / "out"), limit=2)
    assert apply_and_get_ranked_ids(
        make_activity_change(1, 1, 5),
        make_activity_change(2, 2, 4),
        make_activity_change(3, 3, 3),
    ) == [1, 2]
    assert apply_and_get_ranked_ids(
        make_activity_change(4, 2, 7), make_activity_change(5, 4, 6)
    ) == [2, 4]
    assert apply_and_get_ranked_ids(make_activity_change(6, 2, None)) == [4, 1]


def test_late_touch_merges_two_sessions(spark, tmp_path, feed):
    sessions = ContactSessions(spark, str(tmp_path / "out"))
    initial_touches = [
        touch(1, 1, "chat", "2024-03-01 10:00"),
        touch(2, 1, "chat", "2024-03-01 11:00"),
    ]
    assert feed(sessions, initial_touches).count() == 2
    merged_df = feed(
        sessions, [touch(3, 1, "outbound_call", "2024-03-01 10:30"), *initial_touches]
    )
    assert_rows_equal(
        merged_df, [(1, at("2024-03-01 10:00"), at("2024-03-01 11:00"), 3, 2, 1)]
    )


def test_late_arriving_call_clears_overdue_chat(spark, tmp_path, feed):
    overdue_chats = ChatsWithoutCallback(
        make_prepared_leads(spark, [lead(1)]), str(tmp_path / "out")
    )
    chat = touch(1, 1, "chat", "2024-03-01 10:00")
    assert feed(overdue_chats, [chat]).isEmpty()
    assert feed(overdue_chats, [touch(2, None, "sms", "2024-03-02 10:00")]).count() == 1
    assert feed(
        overdue_chats, [touch(3, 1, "outbound_call", "2024-03-02 10:00")]
    ).isEmpty()
    assert feed(overdue_chats, [chat]).isEmpty()


def test_late_valid_reply_reduces_consecutive_failure_count(spark, tmp_path, feed):
    spend = CampaignSpend(spark, str(tmp_path / "out"))
    failed_replies = [make_reply(day, 1, f"2024-03-0{day}", None) for day in (1, 3, 4)]
    assert_rows_equal(feed(spend, failed_replies), [(1, 3, None, None, 3)])
    updated_df = feed(spend, [make_reply(2, 1, "2024-03-02", "0"), *failed_replies])
    assert_rows_equal(updated_df, [(1, 4, 0, at("2024-03-02"), 2)])


def test_running_stream_processes_new_files(spark, tmp_path):
    leads = CurrentLeads(spark, str(tmp_path / "out"))
    append_input_file(tmp_path, leads.feed, [make_change(1, 1, "2024-03-01")])
    query = leads.start(
        stream_table(spark, str(tmp_path), leads.feed), interval="1 second"
    )
    try:
        query.processAllAvailable()
        append_input_file(tmp_path, leads.feed, [make_change(2, 2, "2024-03-01")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert leads.read().count() == 2
