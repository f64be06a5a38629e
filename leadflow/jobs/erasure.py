"""Job that purges leads deleted at the source from the tables that still retain their data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.events import CHANGE_ORDER, is_delete
from leadflow.functions.measures import sum_measures
from leadflow.operators.history import get_latest_changes
from leadflow.scale.skew import skew_join
from leadflow.schemas import LEAD_COLUMNS
from leadflow.storage.files import join_path
from leadflow.storage.scratch import materialize_to_parquet
from leadflow.storage.sinks import replace_table, replace_tables

# Maps each purged table to its primary key and its row count column in the receipt.
PURGED_TABLES = {
    "lead_report": ("lead_id", "report_rows"),
    "lead_changes": ("change_id", "change_rows"),
    "lead_touches": ("touch_id", "touch_rows"),
    "sales_calls": ("call_id", "call_rows"),
}


def erase_deleted_leads(tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Write purged copies of `PURGED_TABLES` to `<output_dir>/purged`; return the stored `receipt`.

    A lead is erased if its latest change is a delete. Only its delete events are retained, with the
    payload nulled out, as tombstones (`markers`) that stop a feed replay from recreating it. The
    receipt counts the removed rows per lead and is written only if the removed and retained row
    counts reconcile with the inputs.
    """
    latest_changes_df = get_latest_changes(
        tables["lead_changes"].select("lead_id", "op", *CHANGE_ORDER)
    )
    deleted_df = materialize_to_parquet(
        latest_changes_df.where(is_delete()).selectExpr(
            "lead_id", "changed_at AS deleted_at"
        )
    )
    purged_tables = {
        f"{name}.parquet": _purge_table(name, tables[name], deleted_df)
        for name in PURGED_TABLES
    }
    written_tables = replace_tables(purged_tables, join_path(output_dir, "purged"))

    tables_to_count = {
        count_col: tables[name] for name, (_, count_col) in PURGED_TABLES.items()
    }
    tables_to_count["change_rows"] = tables_to_count["change_rows"].where(~is_delete())
    tables_to_count["markers"] = written_tables["lead_changes.parquet"]
    receipt_df = deleted_df
    for count_col, df in tables_to_count.items():
        counts_df = df.groupBy("lead_id").agg(F.count("*").alias(count_col))
        receipt_df = receipt_df.join(counts_df, "lead_id", "left")
    receipt_df = materialize_to_parquet(receipt_df.fillna(0))

    removed_counts = receipt_df.agg(*sum_measures(tables_to_count)).first()
    for name, (_, count_col) in PURGED_TABLES.items():
        if (
            written_tables[f"{name}.parquet"].count() + removed_counts[count_col]
            != tables[name].count()
        ):
            raise RuntimeError(f"the kept and removed rows of {name} do not add up")
    return replace_table(receipt_df, output_dir, "receipt")


def _purge_table(table_name: str, df: DataFrame, deleted_df: DataFrame) -> DataFrame:
    primary_key, _ = PURGED_TABLES[table_name]
    joined_df = skew_join(df, deleted_df, ["lead_id"], "left", spread_by=[primary_key])
    is_retained = F.col("deleted_at").isNull()
    if table_name != "lead_changes":
        return joined_df.where(is_retained).select(*df.columns)
    masked_columns = {
        col_name: F.when(is_retained, F.col(col_name))
        for col_name in LEAD_COLUMNS
        if col_name != "lead_id"
    }
    return (
        joined_df.where(is_retained | is_delete())
        .withColumns(masked_columns)
        .select(*df.columns)
    )
