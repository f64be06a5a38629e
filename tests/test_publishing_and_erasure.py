"""Tests for the file output of the publishing and erasure jobs. All test data is synthetic."""

from __future__ import annotations

from unittest.mock import MagicMock

import pytest

from leadflow.cli import main
from leadflow.jobs import publishing
from leadflow.plans.history import erase_deleted_leads
from leadflow.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    make_change,
    make_document,
    lead,
    table,
    touch,
    collect_sorted_rows,
    write_tables,
)

OLDER_DOCUMENT = make_document(2, published="2024-03-23", today_lbl="21/03/2024")
NEWER_DOCUMENT = make_document(
    1, published="2024-03-22", today_lbl="22/03/2024", generado_en="Cancún"
)
MALFORMED_DOCUMENT = make_document(3, published="2024-03-24") | {"body": "<html>"}


def test_site_file_is_overwritten_only_by_newer_valid_report(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "public site"
    site_file = output_dir / "sites" / "1.json"

    def publish(*rows):
        return publishing.publish_latest_reports(
            table(spark, "report_documents", rows), str(output_dir)
        )

    publish(
        OLDER_DOCUMENT,
        MALFORMED_DOCUMENT,
        MALFORMED_DOCUMENT | {"document_id": 4, "site_id": 2},
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(
            publishing, "_write_files", MagicMock(side_effect=InterruptedError)
        )
        publish(NEWER_DOCUMENT)
    assert site_file.read_text(encoding="utf-8") == OLDER_DOCUMENT["body"]

    publish(MALFORMED_DOCUMENT)
    stat_before = site_file.stat()
    result_df = publish(OLDER_DOCUMENT, NEWER_DOCUMENT).select(
        "document_id", "file_bytes", "body"
    )
    assert_rows_equal(
        result_df, [(1, len(NEWER_DOCUMENT["body"]) + 1, NEWER_DOCUMENT["body"])]
    )
    assert site_file.stat().st_mtime_ns == stat_before.st_mtime_ns
    assert list(site_file.parent.iterdir()) == [site_file]


def test_publish_command_writes_site_file(spark, tmp_path):
    documents_path = f"{write_tables(tmp_path, report_documents=[NEWER_DOCUMENT])}/report_documents.parquet"
    main(["publish", "--documents", documents_path, "--output", str(tmp_path / "out")])
    assert (tmp_path / "out" / "sites" / "1.json").read_bytes() == NEWER_DOCUMENT[
        "body"
    ].encode()


def test_erasure_retains_only_scrubbed_tombstones_for_deleted_lead(spark, tmp_path):
    tombstone = make_change(2, 1, "2024-03-02", "delete")
    restoring_change = make_change(4, 2, "2024-03-02")
    expected_tables = {
        "lead_report": [lead(2)],
        "lead_changes": [
            tombstone,
            make_change(3, 2, "2024-03-02", "delete"),
            restoring_change,
            restoring_change,
        ],
        "lead_touches": [
            touch(1, None, "chat", "2024-03-01"),
            touch(2, 9, "chat", "2024-03-01"),
        ],
        "sales_calls": [],
    }
    data_dir = write_tables(
        tmp_path / "in",
        lead_report=[lead(1), lead(2)],
        lead_changes=[
            make_change(1, 1, "2024-03-01"),
            lead(1) | tombstone,
            *expected_tables["lead_changes"][1:],
        ],
        lead_touches=[
            *expected_tables["lead_touches"],
            *[touch(3, 1, "chat", "2024-03-25")] * 2,
        ],
        sales_calls=[{"call_id": 1, "lead_id": 1}],
    )
    audit_df = erase_deleted_leads(spark, data_dir, str(tmp_path / "once"))
    assert_rows_equal(audit_df, [(1, tombstone["changed_at"], 1, 1, 2, 1, 1)])
    purged_dir = str(tmp_path / "once" / "purged")
    for name, rows in expected_tables.items():
        assert_rows_equal(
            read_table(spark, purged_dir, name),
            collect_sorted_rows(table(spark, name, rows)),
        )
    assert_rows_equal(
        erase_deleted_leads(spark, purged_dir),
        [(1, tombstone["changed_at"], 0, 0, 0, 0, 1)],
    )
