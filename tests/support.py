"""Helpers for building test inputs and comparing results. All personal data is fictional."""

from __future__ import annotations

import contextlib
import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from leadflow import ReportClock
from leadflow.operators.cleaning import prepare_leads
from leadflow.plans.sql import load_sql
from leadflow.schemas import TABLES

CLOCK = ReportClock(datetime(2024, 3, 22, 15))

at = datetime.fromisoformat


def lead(lead_id: int, **values: object) -> dict:
    """Build a clean, active lead first contacted on the morning of the report."""
    return {
        "lead_id": lead_id,
        "first_contact_at": at("2024-03-22 13:00"),
        "last_activity_at": at("2024-03-22 14:00"),
        "source": "meta_ad",
        "was_handed_off": False,
        "ai_handled": True,
        "conversation_count": 1,
        "outbound_call_count": 0,
        "customer_name": f"Person {lead_id}",
        "contact_key": f"+999{lead_id:09d}",
        **values,
    }


def make_change(
    change_id: int, lead_id: int, timestamp: str, op: str = "update", **values: object
) -> dict:
    row = {"lead_id": lead_id} if op == "delete" else lead(lead_id, **values)
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": at(timestamp),
        "logged_at": at(timestamp),
        **row,
    }


def touch(
    touch_id: int, lead_id: int | None, kind: str, timestamp: str, **values: object
) -> dict:
    timestamps = {"occurred_at": at(timestamp), "logged_at": at(timestamp)}
    return {
        "touch_id": touch_id,
        "lead_id": lead_id,
        "kind": kind,
        **timestamps,
        **values,
    }


def make_reply(
    reply_id: int, campaign_id: int, timestamp: str, spend: str | None
) -> dict:
    payload = (
        '{"error":{"code":4}}'
        if spend is None
        else f'{{"data":[{{"spend":"{spend}"}}]}}'
    )
    return {
        "reply_id": reply_id,
        "campaign_id": campaign_id,
        "fetched_at": at(timestamp),
        "payload": payload,
    }


def make_report_body(**sections: object) -> str:
    """Build report JSON from the given sections, leaving other required sections empty."""
    required = dict(
        hoy={}, ayer={}, mtd={}, pm_full={}, funnel={}, fuentes=[], daily=[]
    )
    return json.dumps(required | sections, ensure_ascii=False)


def make_document(
    document_id: int, site_id: int = 1, published: str = "2024-03-22", **sections
) -> dict:
    metadata = {
        "document_id": document_id,
        "site_id": site_id,
        "published_at": at(published),
    }
    return metadata | {"body": make_report_body(**sections)}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def make_prepared_leads(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return prepare_leads(table(spark, "lead_report", rows))


def append_input_file(data_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(name, rows), table_dir / "_draft")
    (table_dir / "_draft").rename(
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for name in TABLES:
        append_input_file(data_dir, name, tables.get(name, ()))
    return str(data_dir)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the result as tuples in a deterministic order."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_rows_equal(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[:20],
        expected_rows[:20],
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def assert_matches_sql(
    result: DataFrame, data_dir: str | Path, query_name: str
) -> None:
    expected = run_sql(data_dir, load_sql(query_name))
    actual_schema = to_arrow_schema(result.schema)
    assert [(f.name, f.type) for f in actual_schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(result, collect_sorted_rows(expected))


def get_query_plan(df: DataFrame) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@contextlib.contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return actual == expected
