"""Lead state and running totals maintained from the change feed, in batch or streaming mode."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.clock import ReportClock
from leadflow.functions.events import CHANGE_ORDER, change_order, is_delete
from leadflow.functions.measures import lead_measures, sum_measures
from leadflow.functions.qa_rules import DEFAULT_RULES, QaRules
from leadflow.functions.rows import explode_rows, build_struct
from leadflow.operators.history import get_latest_changes
from leadflow.schemas import LEAD, LEAD_COLUMNS, TABLES, empty_table
from leadflow.storage.files import join_path
from leadflow.storage.scratch import cached
from leadflow.storage.versioned_table import DELETED, VersionedTable

# The table version that holds the initial extract. Changes are committed as later versions.
EXTRACT_VERSION = 0


def extract_folder(folder: str, extract_clock: ReportClock) -> str:
    """Return the folder for tables seeded from the extract taken at `extract_clock`.

    A newer extract may include changes that were never applied to the stored tables and will not
    be redelivered, so each extract gets its own set of tables.
    """
    return join_path(folder, f"extract-{extract_clock.at:%Y%m%dT%H%M%S.%f}")


def full_row_state() -> Column:
    """Return a `state` expression for `LeadStateStore` that retains every lead column."""
    return F.struct(*(name for name in LEAD_COLUMNS if name != "lead_id"))


class LeadStateStore:
    """Stores the latest change and the resulting `state` for each lead.

    `state` is an expression over the lead columns, so each consumer stores only what it needs.
    A deleted lead is kept as a tombstone (null state) so that a late-arriving older change cannot
    restore it. With `keep_previous`, each stored change also includes the state it replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        state: Column,
        *,
        keep_previous: bool = False,
    ):
        self._state = state
        empty_df = self.narrow(empty_table(spark, TABLES["lead_changes"]))
        if keep_previous:
            empty_df = empty_df.withColumn("previous", F.col("state"))
        self.table = VersionedTable(spark, folder, empty_df.schema, ["lead_id"])

    def narrow(self, changes: DataFrame) -> DataFrame:
        """Project batch or streaming changes to the columns that `apply` needs."""
        state = F.when(~is_delete(), self._state).alias("state")
        return changes.select("lead_id", *CHANGE_ORDER, state)

    def seed(self, extract: DataFrame) -> None:
        """Initialize from an extract, whose rows any change supersedes. No-op if already seeded."""
        states = extract.select("lead_id", self._state.alias("state")).dropna(
            subset=["state"]
        )
        null_columns = dict.fromkeys([*CHANGE_ORDER, "previous"], F.lit(None))
        self.table.commit(states.withColumns(null_columns), EXTRACT_VERSION)

    def apply(self, state_changes: DataFrame, version: int) -> None:
        """Upsert each lead's latest change in `state_changes` if it is newer than the stored one."""
        is_newer = F.col("stored_order").isNull() | (
            change_order() > F.col("stored_order")
        )
        with cached(state_changes, worthwhile=self.table.exists()):
            existing = self.table.rows_for(
                state_changes.select("lead_id"), version - 1
            ).select(
                "lead_id",
                change_order().alias("stored_order"),
                F.col("state").alias("previous"),
            )
            updates = (
                get_latest_changes(state_changes)
                .join(existing, "lead_id", "left")
                .where(is_newer)
            )
            self.table.commit(updates, version)

    def read(self, changed_in: int | None = None) -> DataFrame:
        """Return the ID, state fields and change metadata of each lead with a non-null state.

        If `changed_in` is given, return only the states written in that version.
        """
        states = (
            self.table.read() if changed_in is None else self.table.changes(changed_in)
        )
        non_null_states = states.where(F.col("state").isNotNull())
        return non_null_states.select("lead_id", "state.*", "change_id", "changed_at")


class RunningTotals:
    """Per-group aggregates of clean leads, updated incrementally from changed leads only.

    A change retracts the lead's previous contribution from its old group and adds the new one.
    Totals are committed once per state version, so a restart does not double-count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        group_exprs: Mapping[str, Column],
        measures: Sequence[str],
        rules: QaRules = DEFAULT_RULES,
    ):
        self._groups = list(group_exprs)
        self._measures = list(measures)
        fields = {**group_exprs, **lead_measures(measures)}
        contribution = F.when(rules.is_clean(), build_struct(fields))
        self.states = LeadStateStore(
            spark, join_path(folder, "leads"), contribution, keep_previous=True
        )
        empty_df = (
            empty_table(spark, LEAD)
            .withColumns(fields)
            .groupBy(*group_exprs)
            .agg(*sum_measures(measures))
        )
        self.table = VersionedTable(
            spark, join_path(folder, "totals"), empty_df.schema, self._groups
        )

    def seed(self, extract: DataFrame) -> None:
        """Initialize the totals from an extract. No-op if already seeded."""
        self.states.seed(extract)
        self._follow_states()

    def apply(self, state_changes: DataFrame, version: int) -> None:
        """Update the states and totals with changes projected by `states.narrow`."""
        self.states.apply(state_changes, version)
        self._follow_states()

    def _follow_states(self) -> None:
        next_version = self.table.next_version()
        for version in self.states.table.versions():
            if version >= next_version:
                totals = self.table.read()
                updated_totals = add_to_totals(
                    totals, self._corrections(version), self._groups
                )
                self.table.commit(
                    updated_totals.withColumn(DELETED, F.col("leads") == 0), version
                )

    def _corrections(self, version: int) -> DataFrame:
        signed_states = explode_rows(
            {"sign": sign, "lead": F.col(name)}
            for name, sign in (("state", 1), ("previous", -1))
        )
        lead = F.col("lead")
        contributions = (
            self.states.table.changes(version)
            .select(signed_states)
            .where(lead.isNotNull())
        )
        return contributions.select(
            *(lead[name].alias(name) for name in self._groups),
            *((lead[name] * F.col("sign")).alias(name) for name in self._measures),
        )


def add_to_totals(
    totals: DataFrame, deltas: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return updated totals for only the groups present in `deltas`."""
    combined = deltas.withColumn("_touched", F.lit(True)).unionByName(
        totals.withColumn("_touched", F.lit(False))
    )
    sum_exprs = sum_measures(totals.drop(*group_keys).columns)
    merged = combined.groupBy(*group_keys).agg(
        *sum_exprs, F.bool_or("_touched").alias("_touched")
    )
    return merged.where("_touched").drop("_touched")
