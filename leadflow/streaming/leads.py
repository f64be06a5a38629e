"""Live tables over the lead change feed. Results are independent of arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.clock import DEFAULT_ZONE, ReportClock
from leadflow.functions.events import is_clean_after_change
from leadflow.functions.leads import (
    HOT_THRESHOLD,
    VERY_HOT_THRESHOLD,
    arrival_date,
    closer_label,
    detail_columns,
    is_hot,
    is_open,
    source_label,
)
from leadflow.functions.measures import (
    FUNNEL_MEASURES,
    HOT_MEASURES,
    STORED_DAY_MEASURES,
)
from leadflow.functions.periods import TREND_DAYS
from leadflow.functions.qa_rules import DEFAULT_RULES, QaRules
from leadflow.functions.rows import build_struct
from leadflow.jobs.lead_states import (
    LeadStateStore,
    RunningTotals,
    extract_folder,
    full_row_state,
)
from leadflow.operators.history import changes_after
from leadflow.operators.periods import filter_trailing_days
from leadflow.operators.worklists import HANDOFF_LIST_LENGTH, most_recently_active
from leadflow.schemas import DETAIL
from leadflow.storage.files import join_path
from leadflow.storage.scratch import cached
from leadflow.storage.versioned_table import VersionedTable
from leadflow.streaming.live_table import LiveTable


class CurrentLeads(LiveTable):
    """The latest record for each lead in the feed, including test records."""

    feed = "lead_changes"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._leads = LeadStateStore(
            spark, join_path(folder, "leads"), full_row_state()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._leads.narrow(stream)

    def update(self, batch: DataFrame, version: int) -> None:
        self._leads.apply(batch, version)

    def read(self) -> DataFrame:
        return self._leads.read()


class SourceFunnel(LiveTable):
    """The all-time funnel per source, seeded from an extract of the lead table.

    An extract with a different timestamp starts with new state and replays the entire feed.
    """

    feed = "lead_changes"

    def __init__(
        self,
        extract: DataFrame,
        folder: str,
        extract_clock: ReportClock,
        rules: QaRules = DEFAULT_RULES,
    ):
        folder = extract_folder(folder, extract_clock)
        super().__init__(folder)
        self._extract = extract
        self._extracted = extract_clock
        group_by = {"fuente": source_label()}
        measures = FUNNEL_MEASURES + HOT_MEASURES
        self._funnel = RunningTotals(
            extract.sparkSession, folder, group_by, measures, rules
        )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        self._funnel.seed(self._extract)
        return super().start(stream, interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._funnel.states.narrow(changes_after(stream, self._extracted))

    def update(self, batch: DataFrame, version: int) -> None:
        self._funnel.apply(batch, version)

    def read(self) -> DataFrame:
        return self._funnel.table.read()


class DailyKpis(LiveTable):
    """The six daily measures for leads in the feed, over the trend window.

    All days are stored and `clock` filters them only at read time, so the window can advance.
    """

    feed = "lead_changes"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        clock: ReportClock,
        rules: QaRules = DEFAULT_RULES,
    ):
        super().__init__(folder)
        self._clock = clock
        group_by = {"d": arrival_date(clock.zone)}
        self._days = RunningTotals(spark, folder, group_by, STORED_DAY_MEASURES, rules)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._days.states.narrow(stream)

    def update(self, batch: DataFrame, version: int) -> None:
        self._days.apply(batch, version)

    def read(self) -> DataFrame:
        return filter_trailing_days(self._days.table.read(), self._clock, TREND_DAYS)


class RecentHandoffs(LiveTable):
    """The most recently active handoffs, without contact columns.

    Each batch merges its changed leads into the stored top-N list. The publishable columns of all
    handoffs are rescanned only if a listed lead is removed or its activity time moves backward,
    since only then can an unchanged lead enter the list.
    """

    feed = "lead_changes"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zone: str = DEFAULT_ZONE,
        limit: int = HANDOFF_LIST_LENGTH,
        rules: QaRules = DEFAULT_RULES,
    ):
        super().__init__(folder)
        self._limit = limit
        details = build_struct(
            {"last_activity_at": F.col("last_activity_at"), **detail_columns(zone)}
        )
        state = F.when(F.col("was_handed_off") & rules.is_clean(), details)
        self._handoffs = LeadStateStore(spark, join_path(folder, "leads"), state)
        schema = f"position int, lead_id bigint, last_activity_at timestamp_ntz, {DETAIL.toDDL()}"
        self._list = VersionedTable(
            spark, join_path(folder, "list"), schema, ["position"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._handoffs.narrow(stream)

    def update(self, batch: DataFrame, version: int) -> None:
        self._handoffs.apply(batch, version)
        self._list.replace(
            most_recently_active(self._contenders(version), self._limit), version
        )

    def read(self) -> DataFrame:
        return self._list.read().drop("last_activity_at")

    def _contenders(self, version: int) -> DataFrame:
        previous_top = self._list.read(version - 1).drop("position")
        changed_top = self._handoffs.table.changes(version).join(
            F.broadcast(previous_top), "lead_id"
        )
        old_time = F.col("last_activity_at")
        new_time = F.col("state.last_activity_at")
        not_demoted = F.col("state").isNotNull() & F.greatest(
            old_time, new_time
        ).eqNullSafe(new_time)
        not_demoted_by_id = dict(
            changed_top.select("lead_id", not_demoted).take(self._limit)
        )
        if not all(not_demoted_by_id.values()):
            return self._handoffs.read()
        updates = self._handoffs.read(changed_in=version).select(*previous_top.columns)
        return previous_top.where(
            ~F.col("lead_id").isin(list(not_demoted_by_id))
        ).unionByName(updates)


class HotLeadAlerts(LiveTable):
    """One alert per lead and threshold, from the earliest change that left the lead open and hot.

    A late-arriving earlier change corrects an alert, but alerts are never retracted. They never
    expire either, so they are looked up in a dedicated table rather than held in a state store.
    """

    feed = "lead_changes"

    _SCHEMA = (
        "lead_id bigint, threshold int, hot_at timestamp_ntz, odoo_probability double, "
        "cerrador string, change_id bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Sequence[int] = (HOT_THRESHOLD, VERY_HOT_THRESHOLD),
        rules: QaRules = DEFAULT_RULES,
    ):
        super().__init__(folder)
        self._thresholds = list(thresholds)
        self._rules = rules
        key = ["lead_id", "threshold"]
        self._alerts = VersionedTable(
            spark, join_path(folder, "alerts"), self._SCHEMA, key
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.where(
                is_hot(min(self._thresholds))
                & is_open()
                & is_clean_after_change(self._rules)
            )
            .withColumn("threshold", F.explode(F.lit(self._thresholds)))
            .where(is_hot(F.col("threshold")))
            .withColumns({"hot_at": F.col("changed_at"), "cerrador": closer_label()})
            .select(
                "lead_id",
                "threshold",
                "hot_at",
                "odoo_probability",
                "cerrador",
                "change_id",
            )
        )

    def update(self, batch: DataFrame, version: int) -> None:
        # `is_new` breaks ties in favor of the stored row, so a redelivered change is not rewritten.
        earliest = F.min(
            F.struct("hot_at", "change_id", "is_new", "odoo_probability", "cerrador")
        )
        with cached(batch, worthwhile=self._alerts.exists()):
            existing = self._alerts.rows_for(batch.select("lead_id"), version - 1)
            alerts = (
                batch.withColumn("is_new", F.lit(True))
                .unionByName(existing.withColumn("is_new", F.lit(False)))
                .groupBy("lead_id", "threshold")
                .agg(earliest.alias("alert"))
            )
            self._alerts.commit(alerts.select("*", "alert.*").where("is_new"), version)

    def read(self) -> DataFrame:
        return self._alerts.read().drop("change_id")
