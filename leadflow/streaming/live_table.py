"""Shared live table components: micro-batch processing and deduplication of redelivered rows.

A lead can change months after it arrived and rows can be arbitrarily late, so no watermark would
be safe. State is therefore stored in Parquet tables alongside the result, and each micro-batch
looks up only its own keys and writes only the rows it changes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.jobs.lead_states import EXTRACT_VERSION
from leadflow.storage.files import join_path
from leadflow.storage.scratch import cached
from leadflow.storage.versioned_table import VersionedTable


class LiveTable(ABC):
    """A result table in `folder`, updated incrementally from a stream of the input table `feed`.

    Micro-batch `n` reads its tables as of batch `n - 1` and commits one version to each. When
    Spark replays a batch after a restart, committed versions are skipped and missing ones are
    recomputed deterministically, which gives exactly-once semantics.
    """

    feed: ClassVar[str]

    def __init__(self, folder: str):
        self._progress_folder = join_path(folder, "progress")

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan. Filters and projections here are pushed down to the scan."""

    @abstractmethod
    def update(self, batch: DataFrame, version: int) -> None:
        """Process one micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last committed micro-batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as `1 minute`, or `availableNow` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_in)
            .option("checkpointLocation", self._progress_folder)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        self.update(batch, EXTRACT_VERSION + 1 + batch_id)


class DeliveredRowLog:
    """A log of delivered rows, used to deduplicate a stream across micro-batches.

    `schema` must start with the bigint row id, and `time_column` must never be null. A redelivered
    row is an exact duplicate, so it has the same event time. The log is sorted by event date, and
    each batch reads only the dates it contains.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, time_column: str):
        self._id = schema.split()[0]
        self._time = time_column
        self._table = VersionedTable(
            spark, join_path(folder, "delivered"), f"day date, {schema}"
        )

    def keep_new(self, batch: DataFrame, version: int) -> DataFrame:
        """Log and return the distinct rows not seen in earlier batches, adding a `day` column."""
        batch_with_day = batch.withColumn("day", F.col(self._time).cast("date"))
        with cached(batch_with_day, worthwhile=self._table.exists()):
            existing = self._table.rows_for(
                batch_with_day.select("day", self._id), version - 1
            )
            self._table.commit(
                batch_with_day.distinct().join(existing, self._id, "left_anti"), version
            )
        return self._table.changes(version)
