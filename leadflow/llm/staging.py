"""Materialize intermediate results between the steps of a corpus job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadflow.storage.scratch import materialize_to_parquet

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage, where it survives executor loss, and read it back.

    The upstream shuffle files are no longer needed and can be as large as the corpus, so Spark is
    configured to delete them immediately instead of waiting for garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_to_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
