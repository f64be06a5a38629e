"""Report metrics defined as additive measures.

Each metric is a sum of per-lead contributions. This lets the same code aggregate raw leads or a
stored rollup, and lets an incremental aggregate retract a lead's previous contribution.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.leads import (
    HOT_THRESHOLD,
    VERY_HOT_THRESHOLD,
    is_abandoned,
    is_active,
    is_duplicate,
    is_hot,
)
from leadflow.functions.numbers import zero_if_null
from leadflow.functions.reuse import built_once

# Measures for each report section, in display order.
DAY_MEASURES = ("leads", "activos", "ventas", "llamadas", "chats", "abandono")
MONTH_MEASURES = ("leads", "ventas", "llamadas", "chats")
FUNNEL_MEASURES = ("leads", "activos", "abandono", "duplicado", "ventas", "ganados")
HOT_MEASURES = ("p50", "p70")
ALL_MEASURES = (*FUNNEL_MEASURES, *HOT_MEASURES, "llamadas", "chats")

# Measure columns of the stored daily rollup tables.
STATUS_MEASURES = ("leads", "activos", "ventas", "abandono")
STORED_DAY_MEASURES = (*STATUS_MEASURES, "llamadas", "chats")


def status_measures(lead_count: Column) -> dict[str, Column]:
    """Return the disposition and handoff measures for a row representing `lead_count` leads."""
    return {
        "activos": _amount_if(is_active(), lead_count),
        "abandono": _amount_if(is_abandoned(), lead_count),
        "duplicado": _amount_if(is_duplicate(), lead_count),
        "ventas": _amount_if(F.col("was_handed_off"), lead_count),
    }


def lead_measures(names: Iterable[str] = ALL_MEASURES) -> dict[str, Column]:
    """Return a single lead's contribution to each of the named measures."""
    contributions = _all_lead_measures()
    return {name: contributions[name] for name in names}


def total(measure: str, condition: Column | None = None) -> Column:
    """Sum a measure over the rows matching the optional `condition`; 0 if there are none."""
    return zero_if_null(
        F.sum(measure if condition is None else F.when(condition, F.col(measure)))
    )


def sum_measures(measures: Iterable[str]) -> list[Column]:
    """Return `agg` expressions that sum each measure, aliased to the measure name."""
    return [total(measure).alias(measure) for measure in measures]


@built_once
def _all_lead_measures() -> dict[str, Column]:
    one = F.lit(1)
    return {
        "leads": one,
        **status_measures(one),
        "ganados": _amount_if(F.col("odoo_won"), one),
        "p50": _amount_if(is_hot(HOT_THRESHOLD), one),
        "p70": _amount_if(is_hot(VERY_HOT_THRESHOLD), one),
        "llamadas": zero_if_null("outbound_call_count").cast("long"),
        "chats": zero_if_null("conversation_count").cast("long"),
    }


def _amount_if(condition: Column, amount: Column) -> Column:
    return F.when(condition, amount).otherwise(0)
