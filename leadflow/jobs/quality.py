"""Jobs that write lead audit tables: data quality results and status history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadflow.clock import ReportClock
from leadflow.operators.audits import (
    flag_quality_issues,
    quality_failures,
    quality_summary,
)
from leadflow.operators.history import lead_status_history
from leadflow.storage.scratch import scratch_folder
from leadflow.storage.sinks import replace_table


def check_lead_quality(leads: DataFrame, folder: str, clock: ReportClock) -> DataFrame:
    """Write each lead's failed checks to `quality_failures`, then write and return `quality_summary`.

    The leads are scanned once; all counts come from a narrow staging table of check results.
    """
    with scratch_folder(leads.sparkSession, "quality") as scratch_path:
        check_results = replace_table(
            flag_quality_issues(leads, clock), scratch_path, "inspected"
        )
        failures = replace_table(
            quality_failures(check_results), folder, "quality_failures"
        )
        return replace_table(
            quality_summary(check_results, failures), folder, "quality_summary"
        )


def write_status_history(changes: DataFrame, folder: str) -> DataFrame:
    """Write and return `lead_status_history`."""
    return replace_table(lead_status_history(changes), folder, "lead_status_history")
