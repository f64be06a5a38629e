"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from leadflow.plans import activity, people
from leadflow.plans.sql import load_sql
from tests.support import run_sql, collect_sorted_rows

CLEAN_LEADS_SQL = f"({load_sql('clean_leads')})"
CLEAN_TOUCHES_SQL = f"({load_sql('clean_touches')})"


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    """Return the path to the largest sample (where sketches are inexact) or the edge-case data."""
    return str(data_root / "sf0.1") if request.param == "sample" else odd_dir


def assert_counts_are_close(result, expected):
    actual_rows = collect_sorted_rows(result)
    expected_rows = collect_sorted_rows(expected)
    assert [row[:-1] for row in actual_rows] == [row[:-1] for row in expected_rows]
    exact_counts = [row[-1] for row in expected_rows]
    assert [row[-1] for row in actual_rows] == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_distinct_contacts(spark, data_dir):
    exact_sql = f"""
        SELECT fuente, period, count(*), count(DISTINCT contact_key)
        FROM (SELECT *, unnest([strftime(d, '%Y-%m'), 'all']) AS period FROM {CLEAN_LEADS_SQL})
        WHERE period IS NOT NULL
        GROUP BY ALL
    """
    result = people.approx_distinct_contacts(spark, data_dir)
    assert_counts_are_close(result, run_sql(data_dir, exact_sql))


def test_rolling_reach(spark, data_dir):
    exact_sql = f"""
        WITH contacts AS (SELECT DISTINCT activity_day AS day, lead_id FROM {CLEAN_TOUCHES_SQL})
        SELECT last.day, days, count(DISTINCT lead_id)
        FROM (SELECT DISTINCT day, unnest([1, 7, 21]) AS days FROM contacts) last
        JOIN contacts ON contacts.day BETWEEN last.day - days + 1 AND last.day
        GROUP BY ALL
    """
    result = activity.approx_rolling_reach(spark, data_dir)
    assert_counts_are_close(result, run_sql(data_dir, exact_sql))


def test_first_call_quantiles(spark, data_dir):
    exact_sql = f"""
        WITH waits AS (
            SELECT fuente,
                min(epoch_us(occurred_at) - epoch_us(first_contact_at)) / 1e6 / 60 AS wait
            FROM {CLEAN_LEADS_SQL} l JOIN lead_touches USING (lead_id)
            WHERE kind = 'outbound_call' AND occurred_at >= first_contact_at
            GROUP BY lead_id, fuente
        )
        SELECT fuente, list(wait ORDER BY wait) FROM waits GROUP BY fuente
    """
    waits_by_source = dict(collect_sorted_rows(run_sql(data_dir, exact_sql)))
    actual_rows = collect_sorted_rows(
        activity.approx_first_call_quantiles(spark, data_dir)
    )
    assert [row[:2] for row in actual_rows] == [
        (name, len(waits)) for name, waits in waits_by_source.items()
    ]
    for source, count, *estimates in actual_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                waits_by_source[source][min_rank - 1]
                <= estimate
                <= waits_by_source[source][max_rank - 1]
            )


def test_overused_contacts(spark, data_dir):
    exact_sql = f"""
        SELECT name, value, count(*) FROM {CLEAN_LEADS_SQL}
        UNPIVOT (value FOR name IN (customer_name, customer_phone, customer_email, contact_key))
        GROUP BY ALL
    """
    exact_counts = {
        row[:2]: row[2] for row in collect_sorted_rows(run_sql(data_dir, exact_sql))
    }
    num_leads = run_sql(data_dir, load_sql("clean_leads")).num_rows
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(people.approx_overused_contacts(spark, data_dir))
    }
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= max(2, 0.002 * num_leads)
    }
    assert heavy_hitters and heavy_hitters <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= max(2, 0.001 * num_leads)
        assert abs(estimate - exact_counts[key]) <= 0.001 * num_leads
