"""A compact lead rollup from which every count in the report can be derived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.measures import status_measures, sum_measures

_DIMENSIONS = ("d", "fuente", "disposition", "was_handed_off", "ai", "call_sign")
_STORED_MEASURES = ("leads", "ganados", "p50", "p70", "llamadas", "chats")


def lead_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate leads by every dimension the report filters or groups on.

    The result grows with days, sources and dispositions rather than with leads.
    """
    return facts.groupBy(*_DIMENSIONS).agg(*sum_measures(_STORED_MEASURES))


def rollup_facts(rollup: DataFrame) -> DataFrame:
    """Add the derived status measures so the rollup can be used in place of lead-level facts."""
    return rollup.withColumns(status_measures(F.col("leads")))
