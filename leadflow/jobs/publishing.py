"""Publish each site's latest valid report to a stable path that its page can fetch."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.operators.dashboard import report_date
from leadflow.schemas import empty_table
from leadflow.sources.published_reports import usable_reports
from leadflow.storage.files import HadoopFileSystem, join_path
from leadflow.storage.scratch import materialize_to_parquet
from leadflow.storage.versioned_table import VersionedTable

# Sort key for selecting a site's latest report. Null report dates sort first, as the oldest.
_RECENCY_ORDER = ("report_date", "published_at", "document_id")


def publish_latest_reports(documents: DataFrame, folder: str) -> DataFrame:
    """Update `<folder>/sites/<site_id>.json` and return each file's contents after the update.

    The latest documents are committed to the `current` table first. Every file that differs from
    that table is then replaced, so any later run completes an interrupted one.
    """
    spark = documents.sparkSession
    sites = join_path(folder, "sites")
    reports = usable_reports(documents.withColumn("text", F.col("body")), ["today_lbl"])
    recency = F.struct(*_RECENCY_ORDER)
    latest_report = F.max_by(F.struct(*_RECENCY_ORDER, "text"), recency).alias("newest")
    latest_by_site = (
        reports.withColumn("report_date", report_date())
        .groupBy("site_id")
        .agg(latest_report)
    )
    incoming = materialize_to_parquet(latest_by_site.select("site_id", "newest.*"))

    current_table = VersionedTable(
        spark, join_path(folder, "current"), incoming.schema, ["site_id"]
    )
    version = current_table.next_version()
    existing = current_table.rows_for(incoming.select("site_id"), version)
    existing_recency = existing.select("site_id", recency.alias("held"))
    is_newer = F.col("held").isNull() | (recency > F.col("held"))
    current_table.commit(
        incoming.join(existing_recency, "site_id", "left").where(is_newer), version
    )

    def join_published_files() -> DataFrame:
        return current_table.read().join(
            _read_published_files(spark, sites), "site_id", "left"
        )

    _write_files(join_published_files().where("body IS DISTINCT FROM text"), sites)
    return join_published_files().select(
        "site_id", "document_id", "published_at", "report_date", "file_bytes", "body"
    )


def _read_published_files(spark: SparkSession, sites: str) -> DataFrame:
    if not HadoopFileSystem(spark).matching(sites):
        return empty_table(
            spark, StructType.fromDDL("site_id long, file_bytes long, body string")
        )
    return spark.read.load(sites, "binaryFile", pathGlobFilter="*.json").select(
        F.regexp_extract("path", r"/(-?[0-9]+)\.json\z", 1)
        .try_cast("long")
        .alias("site_id"),
        F.col("length").alias("file_bytes"),
        F.col("content").cast("string").alias("body"),
    )


def _write_files(reports: DataFrame, sites: str) -> None:
    """Write one file per site with PyArrow on the executors, as Spark writers generate file names.

    Each file is written to a hidden temporary path and then renamed, so task retries are safe.
    """
    uri = quote(
        HadoopFileSystem(reports.sparkSession).qualified(sites), safe=":/@"
    ).replace("s3a:", "s3:", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for batch in batches:
            fs.create_dir(path)
            for site_id, text in zip(*batch.to_pydict().values(), strict=True):
                temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as file:
                    file.write(text)
                fs.move(temp_path, f"{path}/{site_id}.json")
            yield batch.select(["site_id"])

    contents = reports.select("site_id", F.col("text").cast("binary"))
    contents.mapInArrow(write_partition, "site_id long").write.mode("overwrite").format(
        "noop"
    ).save()
