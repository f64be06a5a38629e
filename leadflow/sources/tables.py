"""Readers for the input tables, each a `<name>.parquet` file or directory under a common root."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from leadflow.schemas import TABLES
from leadflow.storage.files import HadoopFileSystem, join_path

_log = logging.getLogger(__name__)

# Maximum micro-batch size when processing a backlog, unless a file limit is set instead.
_BYTES_PER_BATCH = 64 * 2**30

# The default Parquet row group size, and the minimum compressed text size that justifies a task.
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_BYTES_TO_PARSE = 128 * 2**10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_optional_table(
    spark: SparkSession, location: str | None, name: str
) -> DataFrame | None:
    """Read an optional input table, or return None if `location` is unset or does not exist."""
    if location is None:
        return None
    if not HadoopFileSystem(spark).matching(location):
        _log.warning("found no %s at %s; going on without them", name, location)
        return None
    return spark.read.schema(TABLES[name]).parquet(location)


def read_table_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON or CSV text, repartitioning if needed to parallelize parsing.

    Parsing is far slower than reading, and the text compresses so well that one row group (one
    task) can take minutes. Tables with too few row groups to use every core are repartitioned
    first. Larger tables are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    usage = HadoopFileSystem(spark).usage(table_path(data_dir, name))
    num_row_groups = max(usage.files, usage.bytes // _ROW_GROUP_BYTES)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, usage.bytes // _MIN_BYTES_TO_PARSE
    )
    return df.repartition(num_partitions) if num_partitions > num_row_groups else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream with its declared schema, picking up newly added files."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopFileSystem(spark).is_file(table_path(data_dir, name)):
        # The file source rejects a direct path to a single file but accepts a glob matching it.
        return reader.parquet(table_path(data_dir, "{" + name + "}"))
    return reader.option("recursiveFileLookup", True).parquet(
        table_path(data_dir, name)
    )
