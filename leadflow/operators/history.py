"""Use the change feed to reconstruct history that the current lead table does not retain.

The feed contains duplicate and late-arriving rows and can be heavily skewed towards one lead. Where
only the first or last change is needed, it is found by aggregation, which tolerates all three.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.clock import DEFAULT_ZONE, ReportClock
from leadflow.functions.events import (
    CHANGE_ORDER,
    change_order,
    is_delete,
    is_insert,
    is_clean_after_change,
)
from leadflow.functions.measures import (
    FUNNEL_MEASURES,
    STATUS_MEASURES,
    lead_measures,
    total,
)
from leadflow.functions.qa_rules import DEFAULT_RULES, QaRules
from leadflow.functions.rows import build_struct
from leadflow.functions.times import (
    SECONDS_PER_HOUR,
    interval_to_seconds,
    local_date,
    utc_literal,
)
from leadflow.operators.runs import (
    assign_events_to_runs,
    compute_run_deltas,
    cumulative_totals_by_run,
)
from leadflow.scale.ordered import (
    Next,
    OrderedGroups,
    Previous,
    RunningSum,
    exact_median,
)
from leadflow.storage.scratch import materialize_to_parquet

_STATUS_COLUMNS = (
    "disposition",
    "was_handed_off",
    "odoo_stage",
    "odoo_won",
    "odoo_salesperson",
)


def changes_after(changes: DataFrame, extract_clock: ReportClock) -> DataFrame:
    """Return the changes made after the extract was taken."""
    return changes.where(F.col("changed_at") > utc_literal(extract_clock.at))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each lead, keeping all input columns."""
    values = F.struct(*changes.drop("lead_id").columns)
    latest = changes.groupBy("lead_id").agg(
        F.max_by(values, change_order()).alias("last")
    )
    return latest.select("lead_id", "last.*")


def lead_timelines(
    changes: DataFrame, value: Column, keep: Column | None = None
) -> OrderedGroups:
    """Return each lead's ordered, deduplicated changes, projected to `value`.

    If `keep` is given, only changes that match it are included.
    """
    filtered = changes if keep is None else changes.where(keep)
    deduplicated = filtered.select("lead_id", *CHANGE_ORDER, value).distinct()
    return OrderedGroups.of(deduplicated, ["lead_id"], CHANGE_ORDER, drawn_from=changes)


def lead_status_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each lead's status, including test records.

    A version is valid until the status changes or the lead is deleted; `valid_to` is null for the
    current version.
    """
    status = F.col("status")
    status_struct = F.when(~is_delete(), F.struct(*_STATUS_COLUMNS)).alias("status")
    status_changes = (
        lead_timelines(changes, status_struct)
        .scan(before=Previous(status))
        .where(~status.eqNullSafe(F.col("before")))
        .scan(
            version=RunningSum(status.isNotNull().cast("int")),
            valid_to=Next(F.col("changed_at")),
        )
    )
    return status_changes.rows.where(status.isNotNull()).select(
        "lead_id",
        F.col("version").cast("int"),
        "status.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def funnel_as_it_stood(
    changes: DataFrame, runs: DataFrame, rules: QaRules = DEFAULT_RULES
) -> DataFrame:
    """Compute point-in-time funnel totals from the change feed for each report run."""
    states = changes.select(
        "lead_id",
        *CHANGE_ORDER,
        _measure_contributions(FUNNEL_MEASURES, rules).alias("counted"),
    ).select("lead_id", *CHANGE_ORDER, "counted.*")
    run_states = assign_events_to_runs(
        states.fillna(0, list(FUNNEL_MEASURES)), "changed_at", runs
    )
    deltas = compute_run_deltas(run_states, ["lead_id"], CHANGE_ORDER, FUNNEL_MEASURES)
    return cumulative_totals_by_run(deltas, runs, (), FUNNEL_MEASURES)


def restated_daily_figures(
    changes: DataFrame, zone: str = DEFAULT_ZONE, rules: QaRules = DEFAULT_RULES
) -> DataFrame:
    """Return each arrival day's end-of-day (`_then`) and current (`_now`) metrics."""
    dated_changes = changes.withColumns(
        {
            "day": local_date(F.col("changed_at"), zone),
            "counted": _measure_contributions(STATUS_MEASURES, rules),
        }
    )
    end_of_first_day_key = F.struct(-F.unix_date("day"), *CHANGE_ORDER)
    leads = dated_changes.groupBy("lead_id").agg(
        F.min_by(F.when(is_insert(), F.col("day")), change_order()).alias(
            "arrival_day"
        ),
        F.max_by("counted", end_of_first_day_key).alias("then"),
        F.max_by("counted", change_order()).alias("now"),
    )
    aggregations = (
        total(f"{snapshot}.{measure}").alias(f"{measure}_{snapshot}")
        for snapshot in ("then", "now")
        for measure in STATUS_MEASURES
    )
    return (
        leads.where(F.col("arrival_day").isNotNull())
        .groupBy("arrival_day")
        .agg(*aggregations)
    )


def stage_moves(changes: DataFrame, rules: QaRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per CRM stage transition of a clean lead, with `seconds` in the prior stage."""
    stage = F.col("odoo_stage")
    stage_entries = (
        lead_timelines(
            changes, stage, keep=stage.isNotNull() & is_clean_after_change(rules)
        )
        .scan(from_stage=Previous(stage))
        .where(~stage.eqNullSafe(F.col("from_stage")))
        .scan(entered_at=Previous(F.col("changed_at")))
    )
    return stage_entries.rows.where(F.col("from_stage").isNotNull()).select(
        "lead_id",
        "from_stage",
        stage.alias("to_stage"),
        interval_to_seconds(F.col("changed_at") - F.col("entered_at")).alias("seconds"),
    )


def stage_transitions(changes: DataFrame, rules: QaRules = DEFAULT_RULES) -> DataFrame:
    """Count transitions per CRM stage pair, with the mean and median hours in the prior stage."""
    keys = ["from_stage", "to_stage"]
    transitions = materialize_to_parquet(stage_moves(changes, rules))
    counts = transitions.groupBy(*keys).agg(
        F.count("*").alias("moves"),
        F.count_distinct("lead_id").alias("leads"),
        (F.sum("seconds").cast("double") / F.count("*") / SECONDS_PER_HOUR).alias(
            "mean_hours"
        ),
    )
    median_hours = (F.col("median").cast("double") / SECONDS_PER_HOUR).alias(
        "median_hours"
    )
    return counts.join(
        exact_median(transitions, keys, "seconds").select(*keys, median_hours), keys
    )


def cohort_handoff_curve(
    changes: DataFrame,
    horizons: Sequence[int] = (1, 3, 7, 14),
    zone: str = DEFAULT_ZONE,
    rules: QaRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the share of each weekly lead cohort handed off within each horizon of `days`.

    A lead is `eligible` only once the feed covers its full horizon, so that rates for recent
    cohorts are not understated.
    """
    leads = changes.groupBy("lead_id").agg(
        F.min_by(F.when(is_insert(), F.col("changed_at")), change_order()).alias(
            "start"
        ),
        F.max_by(is_clean_after_change(rules), change_order()).alias("counts"),
        F.min(F.when(F.col("was_handed_off"), F.col("changed_at"))).alias("handed_at"),
    )
    horizon_end = F.col("start") + F.col("days") * F.lit(timedelta(days=1))
    horizon_rows = (
        leads.where(F.col("start").isNotNull() & F.col("counts"))
        .withColumn("cohort", F.trunc(local_date(F.col("start"), zone), "week"))
        .withColumn("days", F.explode(F.lit(list(horizons))))
        .withColumn("covered", horizon_end <= changes.agg(F.max("changed_at")).scalar())
    )
    curve = horizon_rows.groupBy("cohort", "days").agg(
        F.count_if("covered").alias("eligible"),
        F.count_if(F.col("covered") & (F.col("handed_at") <= horizon_end)).alias(
            "handed"
        ),
    )
    return curve.withColumn("share", F.try_divide("handed", "eligible"))


def _measure_contributions(measures: Sequence[str], rules: QaRules) -> Column:
    """Return the lead's contribution to `measures` after a change; null if deleted or excluded."""
    return F.when(is_clean_after_change(rules), build_struct(lead_measures(measures)))
