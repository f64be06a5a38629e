"""Incremental jobs that update stored tables from the changes made since an extract.

Both jobs seed their table from the extract on the first run and write only changed rows after
that. Changes may be replayed, arrive out of order or be split across any number of runs. An extract
with a different timestamp seeds new tables alongside those of the earlier extract.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.clock import ReportClock
from leadflow.functions.leads import arrival_date, source_label
from leadflow.functions.measures import STORED_DAY_MEASURES
from leadflow.functions.qa_rules import DEFAULT_RULES, QaRules
from leadflow.jobs.lead_states import (
    EXTRACT_VERSION,
    LeadStateStore,
    RunningTotals,
    extract_folder,
    full_row_state,
)
from leadflow.operators.history import changes_after
from leadflow.schemas import LEAD_COLUMNS
from leadflow.storage.files import join_path
from leadflow.storage.versioned_table import VersionedTable


def merge_lead_changes(
    extract: DataFrame, changes: DataFrame, folder: str, extract_clock: ReportClock
) -> DataFrame:
    """Apply upserts and deletes to the `merged_leads` table and return its current leads."""
    table_path = extract_folder(join_path(folder, "merged_leads"), extract_clock)
    store = LeadStateStore(extract.sparkSession, table_path, full_row_state())
    store.seed(extract)
    store.apply(
        store.narrow(changes_after(changes, extract_clock)), store.table.next_version()
    )
    return store.read().select(*LEAD_COLUMNS)


def update_daily_totals(
    extract: DataFrame,
    changes: DataFrame,
    folder: str,
    extract_clock: ReportClock,
    rules: QaRules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update and return `daily_totals`, grouped by arrival date and source.

    The `changed` column flags groups that are new or differ from the extract's totals.
    """
    group_exprs = {"d": arrival_date(extract_clock.zone), "fuente": source_label()}
    spark = extract.sparkSession
    base_path = extract_folder(join_path(folder, "daily_totals"), extract_clock)
    totals = RunningTotals(spark, base_path, group_exprs, STORED_DAY_MEASURES, rules)
    totals.seed(extract)
    # Store the baseline separately so it survives cleanup of old versions of the running totals.
    extract_totals = totals.table.read(EXTRACT_VERSION)
    baseline_table = VersionedTable(
        spark, join_path(base_path, "extract_totals"), extract_totals.schema
    )
    baseline_table.replace(extract_totals, EXTRACT_VERSION)
    state_changes = totals.states.narrow(changes_after(changes, extract_clock))
    totals.apply(state_changes, totals.states.table.next_version())

    current = totals.table.read().alias("now")
    baseline = baseline_table.read().alias("then")
    conditions = (
        F.col(f"now.{name}").eqNullSafe(F.col(f"then.{name}"))
        for name in current.columns
    )
    joined = current.join(baseline, reduce(and_, conditions), "left")
    return joined.select("now.*", F.col("then.leads").isNull().alias("changed"))
