"""Tests for physical plan properties that affect performance on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from leadflow.plans import analysis, dashboard, leads, report
from leadflow.sources.tables import read_table_for_parsing
from tests.support import get_query_plan


def get_scanned_columns(plan: str) -> set[str]:
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {field.split(":")[0] for field in schema.split(",")}


@pytest.mark.parametrize(
    ("query", "since"),
    [
        (report.headline_kpis, "2024-02-01T05:00"),
        (report.day_over_day, "2024-03-21T05:00"),
        (report.daily_trend, "2024-03-02T05:00"),
        (report.flow_totals, "2024-03-16T05:00"),
        (report.new_leads_today, "2024-03-22T05:00"),
        (leads.trailing_days, "2024-03-02T05:00"),
    ],
)
def test_local_date_filters_are_pushed_down_as_timestamp_bounds(
    spark, odd_dir, query, since
):
    assert f"GreaterThanOrEqual(first_contact_at,{since})" in get_query_plan(
        query(spark, odd_dir)
    )


def test_prior_month_to_date_pushes_down_upper_bound(spark, odd_dir):
    plan = get_query_plan(report.prior_month_to_date(spark, odd_dir))
    assert "LessThan(first_contact_at,2024-02-23T05:00)" in plan


def test_scan_prunes_unused_columns(spark, odd_dir):
    qa_filter_columns = {
        "customer_name",
        "customer_phone",
        "customer_email",
        "contact_key",
    }
    plan = get_query_plan(report.hot_leads(spark, odd_dir))
    assert get_scanned_columns(plan) == {*qa_filter_columns, "odoo_probability"}


def test_top_n_limits_are_applied_before_any_shuffle(spark, odd_dir):
    handoffs_plan = get_query_plan(report.recent_handoffs(spark, odd_dir))
    assert "TakeOrderedAndProject" in handoffs_plan and "Exchange" not in handoffs_plan
    assert "row_number(), 20, Partial" in get_query_plan(
        analysis.closer_hot_worklist(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboard.kpi_deltas,
        dashboard.source_share,
        dashboard.flow_edges,
        dashboard.audit_report_documents,
    ],
)
def test_documents_are_parsed_once_and_never_shuffled(spark, odd_dir, query):
    plan = get_query_plan(query(spark, odd_dir))
    assert plan.count("from_json") == 1 and "Exchange" not in plan


def test_single_large_file_is_repartitioned_for_parsing(spark, data_root):
    documents = read_table_for_parsing(
        spark, str(data_root / "sf0.1"), "report_documents"
    )
    num_partitions = documents.select(F.spark_partition_id()).distinct().count()
    assert num_partitions >= min(2, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize(
    "query",
    [
        analysis.filled_daily_trend,
        analysis.funnel_cube,
        analysis.source_period_comparison,
    ],
)
def test_reshaping_uses_one_scan_and_no_join(spark, odd_dir, query):
    plan = get_query_plan(query(spark, odd_dir))
    assert plan.count("ReadSchema") == 1 and "Join" not in plan
