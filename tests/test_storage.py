"""Tests for VersionedTable and shared scratch directories."""

from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from leadflow.storage.files import HadoopFileSystem
from leadflow.storage.scratch import scratch_folder, get_checkpoint_dir
from leadflow.storage.versioned_table import DELETED, VersionedTable
from tests.support import assert_rows_equal, get_query_plan

SCHEMA = "id bigint, value int"


def rows(spark, values_by_id: dict):
    """Build a DataFrame of upserts, marking rows whose value is None as deletes."""
    df = spark.createDataFrame(list(values_by_id.items()), SCHEMA).coalesce(1)
    return df.withColumn(DELETED, F.col("value").isNull())


def list_layers(table_dir: Path) -> set[str]:
    return {path.name for path in table_dir.iterdir()}


def test_upserts_and_deletes_match_dict_model_across_compactions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["id"], min_layers=3)
    rng, expected = random.Random(1), {}
    for version in range(0, 22, 2):
        previous_state = dict(expected)
        keys = rng.sample([None, *range(6)], 3)
        changes = {key: rng.choice([None, version, version + 1]) for key in keys}
        table.commit(rows(spark, changes), version)
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_rows_equal(table.read(), expected.items())
        assert_rows_equal(table.read(version - 1), previous_state.items())
    expected_matches = [item for item in expected.items() if item[0] in (1, 3, 5)]
    assert_rows_equal(table.rows_for(spark.range(1, 6, 2), version), expected_matches)
    assert table.rows_for(spark.range(0), version).isEmpty()
    assert len(list_layers(tmp_path)) < 11


def test_lookup_with_outlier_key_avoids_full_table_scan(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.commit(spark.range(1_000).withColumn("value", F.lit(0)), 0)
    matched_df = table.rows_for(rows(spark, {3: 0, 990: 0, 995: 0}).select("id"), 0)
    assert_rows_equal(matched_df, [(3, 0), (990, 0), (995, 0)])
    assert "LessThanOrEqual(id,3)" in get_query_plan(matched_df)
    assert "GreaterThanOrEqual(id,990)" in get_query_plan(matched_df)


def test_small_commits_do_not_trigger_compaction_of_large_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["id"], min_layers=1)
    table.commit(spark.range(50_000).withColumn("value", F.hash("id")), 0)
    for version in (1, 2, 3):
        table.commit(rows(spark, {version: None}), version)
    assert len(list_layers(tmp_path)) == 4
    assert table.read().count() == 49_997


def test_commit_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.commit(rows(spark, {1: 1}), 0)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(
            HadoopFileSystem, "touch", MagicMock(side_effect=InterruptedError)
        )
        table.commit(rows(spark, {1: 2, 2: 2}), 1)
    assert_rows_equal(table.read(), [(1, 1)])
    table.commit(rows(spark, {1: 3}), 1)
    table.commit(rows(spark, {1: 4}), 1)
    assert_rows_equal(table.read(), [(1, 3)])


def test_cleanup_removes_only_layers_from_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA).replace(rows(spark, {1: 0}), 0)
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version in (1, 2, 3):
        table.replace(rows(spark, {1: version}), version)
    assert {int(name.split("-")[0]) for name in list_layers(tmp_path)} == {0, 2, 3}
    assert_rows_equal(table.read(), [(1, 3)])


def test_scratch_dir_is_under_checkpoint_dir_and_removed_on_failure(spark):
    with pytest.raises(InterruptedError), scratch_folder(spark, "trial") as scratch_dir:
        spark.range(1).write.parquet(scratch_dir)
        assert Path(scratch_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        raise InterruptedError
    assert not Path(scratch_dir).exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://a.example:7077", "local-cluster[2,1,512]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(session)


def test_local_mode_temp_checkpoint_dir_is_removed_at_exit(monkeypatch):
    session, mock_register = MagicMock(), MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "local[2]"
    monkeypatch.setattr("atexit.register", mock_register)
    checkpoint_dir = Path(get_checkpoint_dir(session))
    assert checkpoint_dir.is_dir()
    (exit_handler, *args), kwargs = mock_register.call_args
    exit_handler(*args, **kwargs)
    assert not checkpoint_dir.exists()
