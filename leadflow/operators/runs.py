"""Point-in-time metrics for each past report run.

Joining every event to every later run would multiply the data by the number of runs. Instead,
each event is assigned to the first run at or after it, and totals are computed as cumulative sums.
The runs table has only a few rows per day at any data volume, so it is sorted in one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.measures import sum_measures
from leadflow.functions.numbers import zero_if_null
from leadflow.scale.skew import skew_join

RUN_NUMBER = "run_number"

# The spans table has one row of about 40 bytes for each run and each day between runs.
_MAX_BROADCAST_SPANS = 500_000


def number_runs(runs: DataFrame) -> DataFrame:
    """Return `run_id` and `run_at` with a chronological, 1-based `run_number`."""
    run_window = Window.orderBy("run_at", "run_id")
    return runs.select(
        "run_id", "run_at", F.row_number().over(run_window).alias(RUN_NUMBER)
    )


def assign_events_to_runs(
    events: DataFrame, timestamp_col: str, runs: DataFrame
) -> DataFrame:
    """Add the `run_number` of the first run at or after `timestamp_col`; drop unmatched events.

    This is an as-of join. Each run is exploded to one row per day since the previous run, which
    turns the range join into an equi-join on the day.
    """
    run_window = Window.orderBy(RUN_NUMBER)
    span_start = F.col("_since")
    span_end = F.col("run_at")
    span_days = F.sequence(
        F.coalesce(span_start, span_end).cast("date"), span_end.cast("date")
    )
    spans = (
        number_runs(runs)
        .select(RUN_NUMBER, span_end, F.lag(span_end).over(run_window).alias("_since"))
        .withColumn("_day", F.explode(span_days))
    )
    span_count, first_day = spans.agg(
        F.count("*"), F.min("_day").cast("string")
    ).first()
    event_time = F.col(timestamp_col)
    dated_events = events.withColumn(
        "_day", F.greatest(event_time.cast("date"), F.to_date(F.lit(first_day)))
    )
    if span_count <= _MAX_BROADCAST_SPANS:
        joined = dated_events.join(F.broadcast(spans), "_day")
    else:
        joined = skew_join(dated_events, spans, ["_day"], spread_by=events.columns)
    in_span = (event_time <= span_end) & (
        span_start.isNull() | (event_time > span_start)
    )
    return joined.where(in_span).select(*events.columns, RUN_NUMBER)


def compute_run_deltas(
    states: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute the change in each key's measures for every run in which it has a new state.

    Only the latest state per key and run is kept, so each window partition has at most one row
    per run.
    """
    latest_states = states.groupBy(*key_cols, RUN_NUMBER).agg(
        F.max_by(F.struct(*measures), F.struct(*order_cols)).alias("state")
    )
    previous_state = F.lag("state").over(
        Window.partitionBy(*key_cols).orderBy(RUN_NUMBER)
    )
    deltas = (
        (F.col("state")[name] - zero_if_null(previous_state[name])).alias(name)
        for name in measures
    )
    return latest_states.select(*key_cols, RUN_NUMBER, *deltas)


def cumulative_totals_by_run(
    deltas: DataFrame,
    runs: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute the cumulative sum of `deltas` for every group at every run.

    A delta with a null `run_number` does not affect the totals, but its group is still included.
    """
    run_deltas = deltas.groupBy(*group_cols, RUN_NUMBER).agg(
        F.struct(*sum_measures(measures)).alias("step")
    )
    entries = F.collect_list(
        F.when(F.col(RUN_NUMBER).isNotNull(), F.struct(RUN_NUMBER, "step"))
    )
    run_numbers = F.sequence(F.lit(1), runs.agg(F.count("*").cast("int")).scalar())
    dense_deltas = (
        run_deltas.groupBy(*group_cols)
        .agg(F.map_from_entries(entries).alias("steps"))
        .withColumn(RUN_NUMBER, F.explode(run_numbers))
        .select(
            *group_cols, RUN_NUMBER, F.try_element_at("steps", RUN_NUMBER).alias("step")
        )
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy(RUN_NUMBER)
    cumulative_sums = (
        zero_if_null(F.sum(F.col("step")[name]).over(cumulative_window)).alias(name)
        for name in measures
    )
    return (
        dense_deltas.select(*group_cols, RUN_NUMBER, *cumulative_sums)
        .join(number_runs(runs), RUN_NUMBER)
        .select("run_id", "run_at", *group_cols, *measures)
    )
