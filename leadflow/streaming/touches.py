"""Live tables over the chat and call log. Each event is counted once, however late it arrives."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions.events import (
    has_lead_and_time,
    is_answered_call,
    is_call,
    is_chat,
)
from leadflow.functions.measures import sum_measures
from leadflow.functions.rows import explode_rows
from leadflow.jobs.lead_states import add_to_totals
from leadflow.operators.activity import join_touches_to_leads
from leadflow.scale.skew import skew_join
from leadflow.storage.files import join_path
from leadflow.storage.lookups import build_key_filter
from leadflow.storage.scratch import cached, scratch_folder, materialize_to_parquet
from leadflow.storage.sinks import replace_table
from leadflow.storage.versioned_table import DELETED, VersionedTable
from leadflow.streaming.live_table import DeliveredRowLog, LiveTable

_TOUCH_COUNTS_SCHEMA = (
    "touch_id bigint, lead_id bigint, occurred_at timestamp_ntz, "
    "touches int, chats int, calls int, answered int"
)


class HourlyActivity(LiveTable):
    """Chat and call counts for the prepared `leads`, per UTC hour and lead source."""

    feed = "lead_touches"

    _COUNTS = ("touches", "chats", "calls", "answered")
    _KEY = ("hour_start", "fuente")
    _SCHEMA = (
        "hour_start timestamp_ntz, fuente string, "
        "touches bigint, chats bigint, calls bigint, answered bigint"
    )

    def __init__(self, leads: DataFrame, folder: str):
        super().__init__(folder)
        spark = leads.sparkSession
        self._leads = _build_lookup_table(leads, "fuente")
        self._delivered = DeliveredRowLog(
            spark, folder, _TOUCH_COUNTS_SCHEMA, "occurred_at"
        )
        self._hours = VersionedTable(
            spark, join_path(folder, "hours"), self._SCHEMA, self._KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _prepare_touch_counts(stream)

    def update(self, batch: DataFrame, version: int) -> None:
        new_touches = self._delivered.keep_new(batch, version).withColumn(
            "hour_start", F.window("occurred_at", "1 hour")["start"]
        )
        # Pre-aggregate to one row per lead and hour so that high-volume leads do not skew the join.
        increments = (
            new_touches.groupBy("lead_id", "hour_start")
            .agg(*sum_measures(self._COUNTS))
            .join(
                build_key_filter(new_touches.select("lead_id"))(self._leads), "lead_id"
            )
            .drop("lead_id")
        )
        existing = self._hours.rows_for(new_touches.select("hour_start"), version - 1)
        self._hours.commit(add_to_totals(existing, increments, self._KEY), version)

    def read(self) -> DataFrame:
        return self._hours.read()


class ContactSessions(LiveTable):
    """Each lead's touches grouped into sessions, which end after inactivity longer than `gap`.

    New touches are merged with stored sessions within `gap` of them, so a late touch can extend a
    session or merge two. `session_window` would need a watermark to do that in update mode, and
    would shuffle all of a lead's touches to a single task.
    """

    feed = "lead_touches"

    _COUNTS = ("touches", "chats", "calls")
    _SCHEMA = (
        "lead_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "touches bigint, chats bigint, calls bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(folder)
        self._gap = gap
        self._delivered = DeliveredRowLog(
            spark, folder, _TOUCH_COUNTS_SCHEMA, "occurred_at"
        )
        self._sessions = VersionedTable(
            spark,
            join_path(folder, "sessions"),
            self._SCHEMA,
            ["lead_id", "started_at"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _prepare_touch_counts(stream)

    def update(self, batch: DataFrame, version: int) -> None:
        new_touches = self._delivered.keep_new(batch, version)
        existing = self._within_reach(new_touches, version - 1)
        partial_sessions = self._pieces(new_touches).withColumn("is_new", F.lit(True))
        intervals = partial_sessions.unionByName(
            existing.withColumn("is_new", F.lit(False))
        )

        # If a stored session now starts earlier, also emit a tombstone for its old key.
        session_start = F.col("session_start")
        key = F.col("key")
        keys = F.array_distinct(
            F.array(session_start, F.when(~F.col("is_new"), F.col("started_at")))
        )
        changes = (
            self._with_session_start(intervals)
            .withColumn("key", F.explode(keys))
            .where(key.isNotNull())
            .groupBy(
                "lead_id",
                key.alias("started_at"),
                (key != session_start).alias(DELETED),
            )
            .agg(
                F.max("ended_at").alias("ended_at"),
                *sum_measures(self._COUNTS),
                F.bool_or("is_new").alias("is_new"),
            )
            .where(F.col("is_new") | F.col(DELETED))
        )
        self._sessions.commit(changes, version)

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _within_reach(self, touches: DataFrame, version: int) -> DataFrame:
        """Return stored sessions within the gap of each lead's daily time range of new touches."""
        gap = F.lit(self._gap)
        lookup_ranges = touches.groupBy("lead_id", "day").agg(
            (F.min("occurred_at") - gap).alias("reach_from"),
            (F.max("occurred_at") + gap).alias("reach_until"),
        )
        overlaps = F.expr("started_at <= reach_until AND ended_at >= reach_from")
        return self._sessions.rows_for(lookup_ranges, version, overlaps)

    def _pieces(self, touches: DataFrame) -> DataFrame:
        """Pre-aggregate touches into gap-sized tumbling windows, which cannot span two sessions.

        This limits each lead to a few dozen rows per day, small enough for a window function.
        """
        bucket = F.window(
            "occurred_at", f"{self._gap // timedelta(microseconds=1)} microseconds"
        )
        partial_sessions = touches.groupBy("lead_id", bucket).agg(
            F.min("occurred_at").alias("started_at"),
            F.max("occurred_at").alias("ended_at"),
            *sum_measures(self._COUNTS),
        )
        return partial_sessions.drop("window")

    def _with_session_start(self, intervals: DataFrame) -> DataFrame:
        lead_window = Window.partitionBy("lead_id").orderBy("started_at")
        previous_end = F.max("ended_at").over(
            lead_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_session = F.coalesce(
            F.col("started_at") - previous_end > F.lit(self._gap), F.lit(True)
        )
        with_starts = intervals.withColumn(
            "opened_at", F.when(starts_session, F.col("started_at"))
        )
        return with_starts.withColumn(
            "session_start", F.max("opened_at").over(lead_window)
        )


class ChatsWithoutCallback(LiveTable):
    """Chats with the prepared `leads` that were not followed by an outbound call within 24 hours.

    To detect a callback, it is enough to check the lead's last call on the chat's UTC day and its
    first call on the next. The state therefore holds only two calls per lead and day, matched to
    chats with an equi-join. Pending chats, about a day's worth, are stored in a separate table and
    move to the overdue table once the maximum event time reaches their deadline.
    """

    feed = "lead_touches"

    _CALL_DAYS = (
        "lead_id bigint, day date, last_call timestamp_ntz, next_day_call timestamp_ntz"
    )
    _CHATS = "lead_id bigint, day date, touch_id bigint, occurred_at timestamp_ntz"

    def __init__(self, leads: DataFrame, folder: str):
        super().__init__(folder)
        spark = leads.sparkSession
        self._leads = _build_lookup_table(leads)
        self._clock = VersionedTable(
            spark, join_path(folder, "clock"), "newest timestamp_ntz"
        )
        self._waiting = VersionedTable(
            spark, join_path(folder, "waiting"), self._CHATS, ["touch_id"]
        )
        self._overdue = VersionedTable(
            spark, join_path(folder, "overdue"), self._CHATS, ["touch_id"]
        )
        self._call_days = VersionedTable(
            spark, join_path(folder, "calls"), self._CALL_DAYS, ["lead_id", "day"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        type_flags = is_chat().alias("is_chat"), is_call().alias("is_call")
        timestamped = stream.where(F.col("occurred_at").isNotNull())
        return timestamped.select("touch_id", "lead_id", "occurred_at", *type_flags)

    def update(self, batch: DataFrame, version: int) -> None:
        with cached(batch), scratch_folder(batch.sparkSession, "chats") as scratch_dir:
            max_event_time = self._advance_clock(batch, version)
            self._remember_calls(
                batch.where("is_call AND lead_id IS NOT NULL"), version
            )
            candidates = replace_table(
                self._chats_to_review(batch, max_event_time, version),
                scratch_dir,
                "review",
            )
            chats = replace_table(
                self._with_callbacks(candidates, version), scratch_dir, "judged"
            )
            is_due = _callback_deadline() <= max_event_time
            no_callback = ~F.col("called_back")
            for table, was_in_table, belongs_in_table in (
                (self._waiting, F.col("was_waiting"), no_callback & ~is_due),
                (self._overdue, F.col("was_overdue"), no_callback & is_due),
            ):
                changes = chats.where(was_in_table != belongs_in_table)
                table.commit(changes.withColumn(DELETED, ~belongs_in_table), version)

    def read(self) -> DataFrame:
        due_at = _callback_deadline().alias("due_at")
        return self._overdue.read().select("touch_id", "lead_id", "occurred_at", due_at)

    def _advance_clock(self, batch: DataFrame, version: int) -> Column:
        event_times = self._clock.read(version - 1).union(batch.select("occurred_at"))
        self._clock.replace(event_times.agg(F.max("newest").alias("newest")), version)
        return self._clock.read(version).scalar()

    def _remember_calls(self, calls: DataFrame, version: int) -> None:
        called_at = F.col("occurred_at")
        day = called_at.cast("date")
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        call_day_rows = explode_rows(
            [
                {"day": day, "last_call": called_at, "next_day_call": null_timestamp},
                {
                    "day": F.date_sub(day, 1),
                    "last_call": null_timestamp,
                    "next_day_call": called_at,
                },
            ]
        )
        incoming = calls.select("lead_id", call_day_rows)
        merged = (
            incoming.unionByName(
                self._call_days.rows_for(incoming.select("lead_id", "day"), version - 1)
            )
            .groupBy("lead_id", "day")
            .agg(
                F.max("last_call").alias("last_call"),
                F.min("next_day_call").alias("next_day_call"),
            )
        )
        self._call_days.commit(merged, version)

    def _chats_to_review(
        self, batch: DataFrame, max_event_time: Column, version: int
    ) -> DataFrame:
        """Return new chats, pending chats now due, and stored chats that a new call may affect."""
        day = F.col("occurred_at").cast("date").alias("day")
        chats = (
            batch.where("is_chat")
            .select("lead_id", day, "touch_id", "occurred_at")
            .distinct()
        )
        new_chats = join_touches_to_leads(
            chats, build_key_filter(chats.select("lead_id"))(self._leads)
        )
        updated_call_keys = self._call_days.changes(version).select("lead_id", "day")
        due_chats = self._waiting.read(version - 1).where(
            _callback_deadline() <= max_event_time
        )
        waiting = due_chats.unionByName(
            self._waiting.rows_for(updated_call_keys, version - 1)
        )
        overdue = self._overdue.rows_for(updated_call_keys, version - 1)
        return (
            new_chats.withColumn("origin", F.lit("batch"))
            .unionByName(waiting.withColumn("origin", F.lit("waiting")))
            .unionByName(overdue.withColumn("origin", F.lit("overdue")))
            .groupBy(*chats.columns)
            .agg(
                F.bool_or(F.col("origin") == "waiting").alias("was_waiting"),
                F.bool_or(F.col("origin") == "overdue").alias("was_overdue"),
            )
        )

    def _with_callbacks(self, chats: DataFrame, version: int) -> DataFrame:
        """Add a `called_back` flag for chats that received a callback by their deadline."""
        call_days = self._call_days.rows_for(chats.select("lead_id", "day"), version)
        joined = skew_join(
            chats, call_days, ["lead_id", "day"], "left", spread_by=["touch_id"]
        )
        has_callback = F.expr("last_call >= occurred_at") | (
            F.col("next_day_call") <= _callback_deadline()
        )
        return joined.withColumn("called_back", F.coalesce(has_callback, F.lit(False)))


def _callback_deadline() -> Column:
    return F.col("occurred_at") + F.lit(timedelta(days=1))


def _build_lookup_table(leads: DataFrame, *columns: str) -> DataFrame:
    """Materialize selected columns of the filtered leads once per run, for batch lookups by id."""
    return materialize_to_parquet(
        leads.select("lead_id", *columns).sortWithinPartitions("lead_id")
    )


def _prepare_touch_counts(touches: DataFrame) -> DataFrame:
    """Filter to touches with a lead id and timestamp, and add an indicator column per count."""
    type_flags = {
        "chats": is_chat(),
        "calls": is_call(),
        "answered": is_answered_call(),
    }
    counts = {
        "touches": F.lit(1),
        **{name: flag.cast("int") for name, flag in type_flags.items()},
    }
    valid_touches = touches.where(has_lead_and_time())
    return valid_touches.withColumns(counts).select(
        "touch_id", "lead_id", "occurred_at", *counts
    )
