"""Funnel metrics, overall and by source, month, disposition and AI handling.

Stages are independent flags, not sequential steps: a lead can be abandoned, handed off and hot at
the same time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.clock import ReportClock
from leadflow.functions.leads import (
    HOT_THRESHOLD,
    VERY_HOT_THRESHOLD,
    is_abandoned,
    is_active,
    is_duplicate,
    is_hot,
)
from leadflow.functions.measures import (
    FUNNEL_MEASURES,
    HOT_MEASURES,
    total,
    sum_measures,
)
from leadflow.functions.rows import explode_rows
from leadflow.functions.times import date_literal
from leadflow.scale.ordered import GroupSum, OrderedGroups, number_rows
from leadflow.storage.scratch import checkpoint

_OUTCOMES = ("ventas", "abandono", "ganados")


def funnel_totals(facts: DataFrame) -> DataFrame:
    """Return one row of all-time totals for the six funnel stages and hot leads."""
    return facts.agg(*sum_measures(FUNNEL_MEASURES + HOT_MEASURES))


def hot_leads(
    leads: DataFrame, thresholds: Sequence[int] = (HOT_THRESHOLD, VERY_HOT_THRESHOLD)
) -> DataFrame:
    """Return one row where `p<t>` counts leads with close probability at or above threshold `t`."""
    return leads.agg(
        *(
            F.count_if(is_hot(threshold)).alias(f"p{threshold}")
            for threshold in thresholds
        )
    )


def source_totals(facts: DataFrame) -> DataFrame:
    """Return each source's all-time lead count as `total`."""
    return facts.groupBy("fuente").agg(total("leads").alias("total"))


def rank_sources(source_metrics: DataFrame) -> DataFrame:
    """Checkpoint the input and apply `number_sources`, so the leads are scanned only once."""
    return number_sources(checkpoint(source_metrics))


def number_sources(source_metrics: DataFrame) -> DataFrame:
    """Number the rows (one per source) by `total` descending, breaking ties by name."""
    return number_rows(source_metrics, [-F.col("total"), F.col("fuente")])


def source_figures(facts: DataFrame, clock: ReportClock) -> DataFrame:
    """Return each source's month-to-date leads, active leads and handoffs, and all-time leads."""
    since_month_start = F.col("d") >= date_literal(clock.month_start)
    return facts.groupBy("fuente").agg(
        total("leads", since_month_start).alias("mtd"),
        total("activos", since_month_start).alias("act"),
        total("ventas", since_month_start).alias("ventas"),
        total("leads").alias("total"),
    )


def source_breakdown(facts: DataFrame, clock: ReportClock) -> DataFrame:
    """Return `source_figures` ranked by all-time leads."""
    return rank_sources(source_figures(facts, clock))


def funnel_cube(facts: DataFrame) -> DataFrame:
    """Aggregate the funnel by source, arrival month and AI handling, with all subtotals.

    `level` is the grouping id bitmask: 4 if source is rolled up, 2 for month and 1 for AI handling.
    The cube expands its input eightfold, so leads are pre-aggregated to its finest grain first.
    """
    base_totals = facts.groupBy("fuente", _arrival_month(), "ai").agg(
        *sum_measures(FUNNEL_MEASURES)
    )
    cube = base_totals.cube("fuente", "month", "ai").agg(
        F.grouping_id().cast("int").alias("level"), *sum_measures(FUNNEL_MEASURES)
    )
    return cube.select("level", "fuente", "month", "ai", *FUNNEL_MEASURES)


def disposition_breakdown(facts: DataFrame) -> DataFrame:
    """Count inactive leads by source and disposition, with each row's `share` within its source.

    The two flags show where the funnel and the flow diagram define abandonment differently.
    """
    by_disposition = facts.where(~is_active()).groupBy("fuente", "disposition")
    counts = checkpoint(by_disposition.agg(*sum_measures(("leads", "ganados"))))
    # Dispositions can be free text, so their cardinality per source is unbounded.
    by_source = OrderedGroups.of(counts, ["fuente"], ["disposition"])
    return by_source.scan(finished=GroupSum(F.col("leads"))).rows.select(
        *counts.columns,
        (F.col("leads") / F.col("finished")).alias("share"),
        is_abandoned().alias("funnel_abandoned"),
        (~is_duplicate()).alias("flow_abandoned"),
    )


def ai_handling_comparison(facts: DataFrame) -> DataFrame:
    """Compare standardized handoff, abandonment and win rates with and without the AI agent.

    The agent's coverage varies widely by source and month, which biases raw rates. Rates are
    therefore computed within each (source, month) stratum that contains both segments, then averaged
    with the same weights for both (direct standardization).
    """
    segments = {"ai": F.col("ai"), "sin_ai": ~F.col("ai")}
    strata = (
        facts.where(F.col("d").isNotNull())
        .groupBy("fuente", _arrival_month())
        .agg(
            total("leads").alias("leads"),
            *(
                total(measure, condition).alias(f"{measure}_{segment}")
                for measure in ("leads", *_OUTCOMES)
                for segment, condition in segments.items()
            ),
        )
        .where((F.col("leads_ai") > 0) & (F.col("leads_sin_ai") > 0))
    )

    def standardized_rate(outcome: str, segment: str) -> Column:
        stratum_rate = F.col(f"{outcome}_{segment}") / F.col(f"leads_{segment}")
        return (F.sum(stratum_rate * F.col("leads")) / F.sum("leads")).alias(
            f"{outcome}_{segment}"
        )

    rates = strata.agg(
        total("leads").alias("leads"),
        *(
            standardized_rate(outcome, segment)
            for outcome in _OUTCOMES
            for segment in segments
        ),
    )
    return rates.select(
        explode_rows(
            {
                "outcome": outcome,
                "leads": F.col("leads"),
                **{
                    f"rate_{segment}": F.col(f"{outcome}_{segment}")
                    for segment in segments
                },
            }
            for outcome in _OUTCOMES
        )
    )


def _arrival_month() -> Column:
    return F.trunc("d", "month").alias("month")
