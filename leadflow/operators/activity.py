"""Chat and call activity metrics from the event log behind the leads' chat and call counts.

The log is the largest table and is heavily skewed towards a catch-all lead, so it is either
aggregated before being joined to leads or joined with `skew_join`.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.clock import DEFAULT_ZONE, ReportClock
from leadflow.functions.events import (
    TOUCH_ORDER,
    has_lead_and_time,
    is_answered_call,
    is_call,
    is_chat,
    touch_order,
)
from leadflow.functions.leads import UNASSIGNED, arrival_date
from leadflow.functions.measures import sum_measures
from leadflow.functions.numbers import zero_if_null
from leadflow.functions.times import (
    duration_bucket,
    local_date,
    local_hour,
    utc_literal,
)
from leadflow.scale.skew import salt_hot_keys, skew_join

_WAIT_BUCKETS = {
    "under_15m": timedelta(minutes=15),
    "under_1h": timedelta(hours=1),
    "under_4h": timedelta(hours=4),
    "under_24h": timedelta(hours=24),
}
_FOLLOW_UP_MEASURES = ("leads", "ventas", "no_answer", "ganados")

# Long ranges of attempt numbers are exploded in blocks of this size to spread them across tasks.
_ATTEMPTS_PER_BLOCK = 100_000


def agent_daily_activity(
    touches: DataFrame, leads: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Aggregate chats, calls and talk time with `leads` by agent and local event date."""
    keys = ("activity_day", "agent")
    measures = {
        "touches": F.lit(1),
        "chats": is_chat().cast("int"),
        "calls": is_call().cast("int"),
        "answered": is_answered_call().cast("int"),
        "talk_seconds": F.when(is_answered_call(), F.col("duration_s")),
    }
    distinct_touches = (
        touches.where(has_lead_and_time())
        .select(
            "touch_id",
            "lead_id",
            local_date(F.col("occurred_at"), zone).alias("activity_day"),
            F.coalesce("agent", F.lit(UNASSIGNED)).alias("agent"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .distinct()
    )
    per_lead = (
        join_touches_to_leads(distinct_touches, leads)
        .groupBy(*keys, "lead_id")
        .agg(*sum_measures(measures))
    )
    touch_total, *other_totals = sum_measures(measures)
    return per_lead.groupBy(*keys).agg(
        touch_total, F.count("*").alias("leads"), *other_totals
    )


def join_touches_to_leads(
    touches: DataFrame, leads: DataFrame, *columns: str
) -> DataFrame:
    """Inner-join already deduplicated `touches` to `leads`, adding the given lead `columns`."""
    keyed_touches = touches.where(F.col("lead_id").isNotNull())
    return skew_join(
        keyed_touches,
        leads.select("lead_id", *columns),
        ["lead_id"],
        spread_by=["touch_id"],
    )


def with_first_call_wait(
    leads: DataFrame, touches: DataFrame, until: datetime | None = None
) -> DataFrame:
    """Return leads with a first contact, adding the `wait` from then to their first outbound call.

    Calls logged before the first contact or after `until` are ignored. `wait` is null if there is
    no call. All columns of `leads` are shuffled, so pass only those that are needed.
    """
    called_at = F.col("occurred_at")
    contacted_at = F.col("first_contact_at")
    calls = touches.where(is_call() & has_lead_and_time())
    if until is not None:
        calls = calls.where(called_at <= utc_literal(until))
    salted_calls, replicated_leads, join_keys = salt_hot_keys(
        calls.select("lead_id", called_at).distinct(),
        leads.where(contacted_at.isNotNull()),
        ["lead_id"],
        spread_by=["occurred_at"],
    )
    wait = F.min(F.when(called_at >= contacted_at, called_at - contacted_at)).alias(
        "wait"
    )
    return (
        replicated_leads.join(salted_calls, join_keys, "left")
        .groupBy(*leads.columns)
        .agg(wait)
    )


def speed_to_first_call(
    leads: DataFrame, touches: DataFrame, clock: ReportClock
) -> DataFrame:
    """Aggregate lead outcomes by source and time-to-first-call bucket."""
    wait_bucket = duration_bucket(
        F.col("wait"), _WAIT_BUCKETS, missing="never", beyond="later"
    )
    by_bucket = _prepare_follow_ups(leads, touches, clock).groupBy(
        "fuente", wait_bucket.alias("wait_band")
    )
    return by_bucket.agg(*sum_measures(_FOLLOW_UP_MEASURES))


def follow_up_by_arrival_hour(
    leads: DataFrame, touches: DataFrame, clock: ReportClock
) -> DataFrame:
    """Aggregate follow-up and outcomes by local `weekday` (Monday is 1) and `hour` of first contact.

    Use this to find coverage gaps, when leads arrive but no agent is available to call them.
    """
    hour = local_hour(F.col("first_contact_at"), clock.zone)
    return (
        _prepare_follow_ups(leads, touches, clock)
        .groupBy(
            (F.weekday(arrival_date(clock.zone)) + 1).alias("weekday"),
            hour.alias("hour"),
        )
        .agg(
            *sum_measures(_FOLLOW_UP_MEASURES),
            F.count_if(F.col("wait") < F.lit(_WAIT_BUCKETS["under_1h"])).alias(
                "called_under_1h"
            ),
            F.count_if(F.col("wait").isNull()).alias("never_called"),
        )
    )


def call_attempt_yield(touches: DataFrame, leads: DataFrame) -> DataFrame:
    """Count the leads called and reached at each attempt number, up to their first answer.

    Individual calls are never numbered. Each lead is reduced to its attempt count and whether the
    last call was answered; the n-th attempt then covers every lead with n or more attempts.
    """
    per_lead = _summarize_call_attempts(touches).join(leads, "lead_id", "left_semi")
    histogram = per_lead.groupBy("length").agg(
        F.count("*").alias("leads"), F.count_if("answered").alias("answered")
    )
    # With N calls, distinct lengths sum to at most N, so these windows see under sqrt(2N) rows.
    length_window = Window.orderBy("length")
    attempt_ranges = histogram.select(
        (zero_if_null(F.lag("length").over(length_window)) + 1).alias("shortest"),
        "length",
        "answered",
        F.sum("leads").over(Window.orderBy(F.desc("length"))).alias("calls"),
        (F.sum("answered").over(length_window) - F.col("answered")).alias(
            "reached_before"
        ),
        F.sum("leads").over(Window.partitionBy()).alias("first_calls"),
    )
    block_starts = F.sequence("shortest", "length", F.lit(_ATTEMPTS_PER_BLOCK))
    block = F.sequence(
        "start", F.least(F.col("start") + _ATTEMPTS_PER_BLOCK - 1, F.col("length"))
    )
    attempts = (
        attempt_ranges.withColumn("start", F.explode(block_starts))
        .repartition(touches.sparkSession.sparkContext.defaultParallelism, "start")
        .withColumn("attempt", F.explode(block))
    )
    reached = F.when(F.col("attempt") == F.col("length"), F.col("answered")).otherwise(
        0
    )
    return attempts.select(
        F.col("attempt").cast("int"),
        "calls",
        reached.alias("reached"),
        (reached / F.col("calls")).alias("reach_rate"),
        ((F.col("reached_before") + reached) / F.col("first_calls")).alias(
            "cumulative_share"
        ),
    )


def _prepare_follow_ups(
    leads: DataFrame, touches: DataFrame, clock: ReportClock
) -> DataFrame:
    flagged = leads.withColumn(
        "no_answer", (F.col("disposition") == "no_answer").cast("int")
    )
    projected = flagged.select(
        "lead_id", "first_contact_at", "fuente", *_FOLLOW_UP_MEASURES
    )
    return with_first_call_wait(projected, touches, clock.at)


def _summarize_call_attempts(touches: DataFrame) -> DataFrame:
    """Count each lead's calls up to and including its first answer, and flag if it ever answered."""
    calls = touches.where(is_call() & has_lead_and_time())
    answers_by_lead = calls.where(is_answered_call()).groupBy("lead_id")
    first_answers = answers_by_lead.agg(F.min(touch_order()).alias("first_answer"))
    distinct_calls = calls.select("lead_id", *TOUCH_ORDER).distinct()
    first_answer = F.col("first_answer")
    return (
        skew_join(
            distinct_calls, first_answers, ["lead_id"], "left", spread_by=["touch_id"]
        )
        .where(first_answer.isNull() | (touch_order() <= first_answer))
        .groupBy("lead_id")
        .agg(
            F.count("*").alias("length"),
            F.bool_or(first_answer.isNotNull()).alias("answered"),
        )
    )
