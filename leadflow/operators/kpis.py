"""Headline KPIs with day-over-day and month-over-month comparisons.

Every measure is attributed to the lead's arrival date. "Calls today" therefore means all calls so
far to leads that arrived today, and historical values change as their leads are updated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.clock import DEFAULT_ZONE, ReportClock
from leadflow.functions.measures import (
    DAY_MEASURES,
    MONTH_MEASURES,
    total,
    sum_measures,
)
from leadflow.functions.numbers import rounded_percent
from leadflow.functions.periods import (
    date_labels,
    period_conditions,
    previous_month_start,
)
from leadflow.functions.rows import explode_rows
from leadflow.functions.times import date_literal
from leadflow.operators.periods import filter_by_arrival_date, attach_as_of

_PERIOD_MEASURES = {
    "hoy": DAY_MEASURES,
    "ayer": DAY_MEASURES,
    "mtd": MONTH_MEASURES,
    "pm_full": MONTH_MEASURES,
    "pm_mtd": ("leads",),
}

# Measure and period abbreviations used in KPI column names, such as `call_pm`.
_SHORT_NAMES = {
    "leads": "l",
    "activos": "act",
    "ventas": "v",
    "llamadas": "call",
    "chats": "chat",
    "abandono": "ab",
    "pm_full": "pm",
}

# The (current, previous) periods for each comparison scope.
_COMPARISONS = {
    "day": ("hoy", "ayer"),
    "month": ("mtd", "pm_full"),
    "like_for_like": ("mtd", "pm_mtd"),
}


def headline_kpis(facts: DataFrame, clock: ReportClock) -> DataFrame:
    """Return one row with 21 KPIs and three date labels. KPIs are 0 if there are no leads."""
    as_of = date_literal(clock.today)
    recent_facts = filter_by_arrival_date(
        facts, clock.zone, clock.previous_month_start, clock.today
    )
    return recent_facts.agg(*_period_totals(as_of)).withColumns(date_labels(as_of))


def daily_totals(facts: DataFrame) -> DataFrame:
    """Sum the six daily measures by arrival date `d`."""
    return facts.groupBy("d").agg(*sum_measures(DAY_MEASURES))


def headline_by_date(
    facts: DataFrame, dates: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute headline KPIs for each distinct `as_of` in `dates`, using the current lead state.

    Only the months in those dates' lookback periods are read. They are pre-aggregated to daily
    totals, so additional dates need no extra scan of the leads.
    """
    as_of = F.col("as_of")
    start_date, end_date = dates.agg(
        previous_month_start(F.min(as_of)), F.max(as_of)
    ).first()
    recent_facts = (
        filter_by_arrival_date(facts, zone, start_date, end_date)
        if start_date
        else facts.limit(0)
    )
    lookback_totals = attach_as_of(
        daily_totals(recent_facts), dates.select(as_of).distinct()
    )
    return (
        lookback_totals.groupBy(as_of)
        .agg(*_period_totals(as_of))
        .withColumns(date_labels(as_of))
    )


def period_figures(period: str) -> dict[str, Column]:
    """Return the KPI columns for one period, keyed by full measure name."""
    return {
        measure: F.col(_period_column_name(measure, period))
        for measure in _PERIOD_MEASURES[period]
    }


def day_over_day(facts: DataFrame, clock: ReportClock) -> DataFrame:
    """Return the six daily measures in two rows: today (`hoy`) and yesterday (`ayer`)."""
    recent_facts = filter_by_arrival_date(
        facts, clock.zone, clock.days_ago(1), clock.today
    )
    return _unpivot_periods(recent_facts, clock, ("hoy", "ayer"))


def month_over_month(facts: DataFrame, clock: ReportClock) -> DataFrame:
    """Return two rows of totals: month to date (`mtd`) and the full previous month (`pm_full`)."""
    recent_facts = filter_by_arrival_date(
        facts, clock.zone, clock.previous_month_start, clock.today
    )
    return _unpivot_periods(recent_facts, clock, ("mtd", "pm_full"))


def prior_month_to_date(facts: DataFrame, clock: ReportClock) -> DataFrame:
    """Return one row with the previous month's lead count up to the same day of the month."""
    prior_mtd_facts = filter_by_arrival_date(
        facts, clock.zone, clock.previous_month_start, clock.month_ago
    )
    return prior_mtd_facts.agg(total("leads").alias("pm_mtd_leads"))


def source_period_comparison(facts: DataFrame, clock: ReportClock) -> DataFrame:
    """Compare four measures period over period by source, to show which drove KPI changes.

    `pct` is the change rounded to a whole percent, or null if the previous value is 0.
    """
    source_totals = facts.groupBy("fuente").agg(
        *(
            total(measure, in_period).alias(_period_column_name(measure, period))
            for period, in_period in period_conditions(
                F.col("d"), date_literal(clock.today)
            ).items()
            for measure in MONTH_MEASURES
        )
    )
    comparison_rows = explode_rows(
        {
            "scope": scope,
            "metric": measure,
            "cur": F.col(_period_column_name(measure, current_period)),
            "prev": F.col(_period_column_name(measure, previous_period)),
        }
        for scope, (current_period, previous_period) in _COMPARISONS.items()
        for measure in MONTH_MEASURES
    )
    pct_change = rounded_percent(F.col("cur") - F.col("prev"), F.col("prev"))
    return source_totals.select("fuente", comparison_rows).withColumn("pct", pct_change)


def _period_column_name(measure: str, period: str) -> str:
    return f"{_SHORT_NAMES[measure]}_{_SHORT_NAMES.get(period, period)}"


def _period_totals(
    as_of: Column, periods: Iterable[str] = tuple(_PERIOD_MEASURES)
) -> list[Column]:
    conditions = period_conditions(F.col("d"), as_of)
    return [
        total(measure, conditions[period]).alias(_period_column_name(measure, period))
        for period in periods
        for measure in _PERIOD_MEASURES[period]
    ]


def _unpivot_periods(
    facts: DataFrame, clock: ReportClock, periods: Sequence[str]
) -> DataFrame:
    wide_totals = facts.agg(*_period_totals(date_literal(clock.today), periods))
    return wide_totals.select(
        explode_rows({"period": name, **period_figures(name)} for name in periods)
    )
