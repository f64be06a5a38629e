"""Approximate aggregations using mergeable sketches, where exact results need a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.clock import DEFAULT_ZONE
from leadflow.functions.periods import FLOW_DAYS, TREND_DAYS
from leadflow.functions.rows import explode_rows
from leadflow.functions.times import interval_to_seconds, local_date
from leadflow.operators.activity import with_first_call_wait
from leadflow.schemas import PRIVATE_COLUMNS
from leadflow.storage.scratch import checkpoint

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_PRECISION = 14

# Quantiles have a relative rank error of at most 1/2,000.
_QUANTILE_ACCURACY = 2000

# A frequent-items sketch that tracks m values miscounts by at most 3.5/m of the rows, and
# truncating it to the top k misses at most 1/k. These sizes keep the combined error within a
# fifth of the target share.
_TRACKED_PER_SHARE = 48
_LISTED_PER_SHARE = 8

# Frequent-items sketches are too large to send to a single task, so they are merged in groups.
_MERGE_GROUPS = 1024


def distinct_contacts(leads: DataFrame) -> DataFrame:
    """Estimate distinct contact keys per source, by month and for all time (`all`).

    The all-time estimate merges the monthly sketches, so the leads are scanned once.
    """
    # Hash the keys first because the sketch ignores empty strings.
    monthly_sketches = leads.groupBy(
        "fuente", F.trunc("d", "month").alias("month")
    ).agg(
        F.count("*").alias("leads"),
        F.hll_sketch_agg(F.xxhash64("contact_key"), _HLL_PRECISION).alias("sketch"),
    )
    periods = F.array_compact(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("fuente", "period")
        .agg(
            F.sum("leads").alias("leads"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("contacts"),
        )
    )


def rolling_reach(
    touches: DataFrame,
    leads: DataFrame,
    window_lengths: Sequence[int] = (1, FLOW_DAYS, TREND_DAYS),
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Estimate distinct leads with a touch in the trailing `days` days, for each active day.

    Each window merges daily sketches, which avoids duplicating touches across windows.
    """
    daily_sketches = (
        touches.where(F.col("occurred_at").isNotNull())
        .select("lead_id", local_date(F.col("occurred_at"), zone).alias("day"))
        .distinct()
        .join(leads.select("lead_id"), "lead_id")
        .groupBy("day")
        .agg(F.hll_sketch_agg("lead_id", _HLL_PRECISION).alias("sketch"))
    )
    window_offsets = explode_rows(
        {"days": days, "age": offset}
        for days in window_lengths
        for offset in range(days)
    )
    return (
        daily_sketches.select("day", "sketch", window_offsets)
        .groupBy(F.date_add("day", "age").alias("activity_day"), "days")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("leads"),
            (F.min("age") == 0).alias("active"),
        )
        .where("active")
        .drop("active")
    )


def first_call_quantiles(
    leads: DataFrame, touches: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count called leads per source and estimate percentiles `q<p>` of minutes to first call."""
    wait_minutes = interval_to_seconds(F.col("wait")).cast("double") / 60
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = (
        with_first_call_wait(
            leads.select("lead_id", "first_contact_at", "fuente"), touches
        )
        .where(F.col("wait").isNotNull())
        .groupBy("fuente")
        .agg(
            F.count("*").alias("leads"),
            F.percentile_approx(wait_minutes, probabilities, _QUANTILE_ACCURACY).alias(
                "waits"
            ),
        )
    )
    percentile_columns = (
        F.col("waits")[index].alias(f"q{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return summary.select("fuente", "leads", *percentile_columns)


def overused_contacts(leads: DataFrame, target_share: float = 0.002) -> DataFrame:
    """Find unusually frequent contact values, such as placeholders, in a single pass.

    Returns every value that occurs in at least `target_share` of the leads and in two or more
    leads. Values below half that share are never returned. The result contains PII and must not
    be published.
    """
    sketch_sizes = [
        F.lit(math.ceil(size / target_share))
        for size in (_LISTED_PER_SHARE, _TRACKED_PER_SHARE)
    ]
    top_k_aggs = (
        F.call_function("approx_top_k", name, *sketch_sizes).alias(name)
        for name in PRIVATE_COLUMNS
    )
    partition_groups = leads.groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("tasks")
    )
    summaries = checkpoint(
        partition_groups.agg(F.count("*").alias("leads"), *top_k_aggs)
    )
    threshold = summaries.agg(
        F.greatest(F.sum("leads") * target_share * 0.75, F.lit(2))
    ).scalar()
    return (
        summaries.unpivot([], list(PRIVATE_COLUMNS), "contact_column", "top")
        .select("contact_column", F.inline("top").alias("contact_value", "count"))
        .where(F.col("contact_value").isNotNull())
        .groupBy("contact_column", "contact_value")
        .agg(F.sum("count").alias("leads"))
        .where(F.col("leads") >= threshold)
    )
