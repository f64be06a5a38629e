"""Scratch storage for intermediate results that must survive executor loss.

Results are written under the shared directory configured in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from leadflow.storage.files import HadoopFileSystem, join_path
from leadflow.storage.sinks import replace_table

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    The directory must be configured except in local mode, which falls back to a new temporary
    directory that is deleted when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="leadflow-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory and return the checkpointed DataFrame."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    Prefer this to `checkpoint` for results that grow with the input. It is slightly slower to set
    up but several times faster to reread, and gives Spark accurate size statistics. The table is
    deleted when the application exits.
    """
    scratch_dir = new_scratch_path(rows.sparkSession, "staged")
    try:
        return replace_table(rows, scratch_dir, "rows")
    finally:
        HadoopFileSystem(rows.sparkSession).discard_at_exit(scratch_dir)


@contextmanager
def cached(rows: DataFrame, worthwhile: bool = True) -> Iterator[None]:
    """Persist `rows` within the context if `worthwhile` is true. Lost blocks are recomputed."""
    if not worthwhile or rows.is_cached:
        yield
        return
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return join_path(
        get_checkpoint_dir(spark), f"leadflow-{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a `new_scratch_path` for a job's temporary tables and delete it on exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    try:
        yield scratch_dir
    finally:
        HadoopFileSystem(spark).discard(scratch_dir)
