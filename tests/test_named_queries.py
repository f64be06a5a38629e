"""Tests that every query expressible in plain SQL matches its reference SQL in DuckDB."""

from __future__ import annotations

import re

import pytest

from leadflow.plans.catalog import named_queries
from leadflow.plans.sql import has_sql, load_sql
from tests.support import assert_matches_sql, get_query_plan, run_sql, write_tables

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    result = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result)
    )
    assert_matches_sql(result, data_dir, name)


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_hot_keys_split(spark, odd_dir, name):
    assert run_sql(odd_dir, load_sql(name)).num_rows > 0
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if has_sql(name):
        assert_matches_sql(result, empty_dir, name)
    else:
        empty_snapshot_sections = 12
        assert result.count() == (
            empty_snapshot_sections if name.endswith("_snapshot") else 0
        )
