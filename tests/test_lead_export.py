"""Tests for importing CSV dumps. All records are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta

from leadflow.jobs.ingest import import_lead_export
from leadflow.plans import leads as queries
from leadflow.schemas import LEAD_COLUMNS
from leadflow.sources.tables import read_table
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_rows_equal, lead, table, collect_sorted_rows


def dumped(row: dict, **raw_fields: str) -> str:
    """Serialize a lead as a database CSV record, with `raw_fields` as verbatim overrides."""

    def format_field(value: object) -> str:
        match value:
            case None:
                return ""
            case bool():
                return "t" if value else "f"
            case datetime():
                return f"{value - timedelta(hours=5)}-05"
            case str() if not value or set(value) & set('",\r\n'):
                return '"' + value.replace('"', '""') + '"'
        return str(value)

    return ",".join(
        raw_fields.get(name, format_field(row.get(name))) for name in LEAD_COLUMNS
    )


def run_import(spark, output_dir, records):
    lines = (
        {"line_id": line_id, "record": record} for line_id, record in enumerate(records)
    )
    return import_lead_export(table(spark, "lead_export_lines", lines), str(output_dir))


def test_leads_round_trip_through_csv(spark, tmp_path):
    edge_cases = ['"', '""', ",", "\r\n", " ", "#", "\\", '\\"', "é", 'a""' * 20_000]
    rows = generate_edge_case_tables(seed=2)["lead_report"]
    rows += [
        lead(1000 + n, source=text, odoo_salesperson=text)
        for n, text in enumerate(edge_cases)
    ]
    imported = run_import(spark, tmp_path, map(dumped, rows))
    assert_rows_equal(
        imported.drop("line_id"), collect_sorted_rows(table(spark, "lead_report", rows))
    )


def test_invalid_records_are_quarantined_with_a_reason(spark, tmp_path):
    invalid_values = {
        "lead_id": ["s/n", "9223372036854775808", "1.0"],
        "first_contact_at": [
            "2024-02-30 10:00:00-05",
            "2024-03-01 10:00:00",
            "2024-03-01",
            "ayer",
        ],
        "last_activity_at": ["2024-03-01 24:00:00+00", "2024-03-01T10:00:00+00"],
        "was_handed_off": ["true", "T", '""'],
        "conversation_count": [" 1", "2147483648", '""', '"1\n"'],
        "odoo_probability": ["35%", "NaN", "1e999", "1d"],
    }
    cases = [
        (None, "blank record"),
        ("  ", "blank record"),
        (",".join(LEAD_COLUMNS), "header"),
        (dumped(lead(1)) + ",", "wrong number of fields"),
        (dumped(lead(1))[:-1], "wrong number of fields"),
        (dumped(lead(1), source='"open'), "stray or unclosed quote"),
        (dumped(lead(1), lead_id=""), "missing lead_id"),
    ]
    for name, values in invalid_values.items():
        cases += [
            (dumped(lead(1), **{name: value}), f"invalid {name}") for value in values
        ]
    assert run_import(spark, tmp_path, [record for record, _ in cases]).isEmpty()
    expected = [
        (line_id, reason, record) for line_id, (record, reason) in enumerate(cases)
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "quarantine")), expected)


def test_import_keeps_latest_valid_version_and_overwrites_on_rerun(spark, tmp_path):
    run_import(spark, tmp_path, [dumped(lead(9))])
    versions = [dumped(lead(1, source=source)) for source in "ab"]
    imported = run_import(spark, tmp_path, [*versions, dumped(lead(1), odoo_won="?")])
    assert_rows_equal(imported.select("lead_id", "source", "line_id"), [(1, "b", 1)])
    outcomes = spark.read.parquet(str(tmp_path / "line_outcomes"))
    assert_rows_equal(outcomes, [(0, "superseded"), (1, "kept"), (2, "quarantined")])


def test_sample_import_matches_python_csv_module(spark, data_root, tmp_path):
    to_bool = {"t": True, "f": False}.__getitem__

    def to_utc(text: str) -> datetime:
        ts = datetime.fromisoformat(text)
        return ts.replace(tzinfo=None) - ts.utcoffset()

    def to_int32(text: str) -> int:
        if int(text) not in range(-(2**31), 2**31):
            raise ValueError(text)
        return int(text)

    parsers = [
        int,
        to_utc,
        to_utc,
        str,
        str,
        to_bool,
        to_bool,
        to_int32,
        to_int32,
        *[str] * 6,
        float,
        to_bool,
        str,
    ]
    data_dir = str(data_root / "sf0.01")
    lines = collect_sorted_rows(read_table(spark, data_dir, "lead_export_lines"))
    expected = {}
    for line_id, record in lines:
        fields = next(csv.reader(io.StringIO(record or "", newline="")), [])
        try:
            row = [
                parse(text) if text else None
                for parse, text in zip(parsers, fields, strict=True)
            ]
        except (KeyError, ValueError):
            continue
        expected[row[0]] = (*row, line_id)
    expected.pop(None, None)

    # The csv module cannot distinguish empty strings from nulls.
    imported = queries.import_lead_export(spark, data_dir, str(tmp_path)).replace(
        "", None
    )
    assert_rows_equal(imported, expected.values())
    assert spark.read.parquet(str(tmp_path / "line_outcomes")).count() == len(lines)
