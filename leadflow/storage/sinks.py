"""Parquet writers for result tables.

Each table is written to a subdirectory of the output directory, named after the table. The output
directory itself is never overwritten, so its other contents are preserved.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from leadflow.concurrency import run_concurrently
from leadflow.storage.files import join_path


def replace_table(
    rows: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table, overwriting any existing or partial output, and read it back."""
    path = join_path(folder, name)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by)
    return _read_back(rows, path)


def replace_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Run `replace_table` concurrently for several independent tables."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(replace_table, rows, folder, name) for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))


def replace_partitions(
    rows: DataFrame, folder: str, name: str, partition_by: str
) -> DataFrame:
    """Overwrite only the partitions present in `rows`, and read the whole table back.

    Dynamic partition overwrite stages the new partitions and moves each into place, so an
    interrupted write does not create duplicates.
    """
    path = join_path(folder, name)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, partitionBy=partition_by)
    return _read_back(rows, path)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
