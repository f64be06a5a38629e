"""Tests that splitting hot keys reduces partition skew without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadflow.operators import runs
from leadflow.plans import history
from leadflow.scale import ordered
from leadflow.scale.ordered import (
    Next,
    GroupSum,
    LastNonNull,
    OrderedGroups,
    Previous,
    RunningSum,
    exact_median,
    number_rows,
)
from leadflow.scale.skew import ROWS_PER_TASK_SETTING, skew_join
from leadflow.storage import lookups
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    settings,
    collect_sorted_rows,
)

NUM_ROWS = 6000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half the rows share one key and some keys are null."""
    return spark.range(NUM_ROWS).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 501 END AS key",
        "CASE WHEN id % 11 > 0 THEN timestamp_ntz'2024-03-10 02:30' "
        "+ make_dt_interval(0, 0, 0, id % 13 * 0.000001) END AS time",
        "id",
        "CASE WHEN id % 400 < 2 OR key > 0 THEN id % 17 - 5 END AS value",
    )


@pytest.fixture
def split(spark):
    overrides = {
        ROWS_PER_TASK_SETTING: "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


def get_max_partition_rows(df) -> int:
    # Reading every column keeps Spark from pruning away the step under test.
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash("*"))
    )
    return max(row[1] for row in partition_stats.collect())


def assert_scans_equal_plain_windows(df):
    value = F.col("value")
    scanned = OrderedGroups.of(df, ["key"], ["time", "id"]).scan(
        previous=Previous(value),
        following=Next(value),
        latest=LastNonNull(value),
        running=RunningSum(value),
        whole=GroupSum(value),
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected = df.select(
        "*",
        F.lag(value).over(window),
        F.lead(value).over(window),
        F.last(value, ignorenulls=True).over(window),
        F.coalesce(F.sum(value).over(window), F.lit(0)),
        F.sum(value).over(Window.partitionBy("key")),
    )
    assert_rows_equal(scanned.rows, collect_sorted_rows(expected))
    return scanned.rows


@pytest.mark.usefixtures("split")
def test_scans_over_split_groups_match_plain_windows(rows):
    assert get_max_partition_rows(assert_scans_equal_plain_windows(rows)) < NUM_ROWS / 4


@pytest.mark.usefixtures("split")
def test_scans_match_plain_windows_when_split_points_are_capped(rows, monkeypatch):
    monkeypatch.setattr(ordered, "_MAX_CUTS", 5)
    assert_scans_equal_plain_windows(rows)
    assert_scans_equal_plain_windows(rows.withColumn("key", F.col("key") % 8))


def test_small_groups_use_plain_window_without_join(rows):
    assert "Join" not in get_query_plan(assert_scans_equal_plain_windows(rows))


@pytest.mark.usefixtures("split")
def test_global_row_numbering_is_distributed_across_partitions(rows):
    numbered = number_rows(rows.select("id"), [-F.col("id")])
    assert_rows_equal(numbered, [(NUM_ROWS - n, n) for n in range(NUM_ROWS)])
    assert get_max_partition_rows(numbered) < NUM_ROWS / 4


@pytest.mark.usefixtures("split")
def test_exact_median_matches_builtin_median(rows):
    df = rows.where("key IS NOT NULL").withColumn(
        "value", F.col("id") * F.col("id") % 997
    )
    expected = collect_sorted_rows(df.groupBy("key").agg(F.median("value")))
    assert_rows_equal(exact_median(df, ["key"], "value"), expected)


@pytest.mark.usefixtures("split")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, how):
    # The right side has a narrower join key type and two rows for the hot key.
    right = spark.range(-1, 300).selectExpr(
        "int(greatest(id, 0)) AS key", "id AS label"
    )
    joined = skew_join(rows, right, ["key"], how, spread_by=["id"])
    expected = rows.join(right, "key", how)
    assert joined.columns == expected.columns
    assert_rows_equal(joined, collect_sorted_rows(expected))
    assert get_max_partition_rows(joined) < joined.count() / 4


@pytest.mark.usefixtures("tiny_tasks")
def test_falls_back_to_shuffle_join_above_broadcast_limit(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(runs, "_MAX_BROADCAST_SPANS", 1)
    monkeypatch.setattr(lookups, "_MAX_BROADCAST_KEYS", 1)
    historical_funnels = history.funnel_as_it_stood(spark, odd_dir)
    assert "Broadcast" not in get_query_plan(historical_funnels)
    assert_matches_sql(historical_funnels, odd_dir, "funnel_as_it_stood")
    assert_matches_sql(
        history.merge_lead_changes(spark, odd_dir), odd_dir, "merge_lead_changes"
    )


def test_skew_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="full"):
        skew_join(rows, rows, ["key"], "full", spread_by=["id"])
