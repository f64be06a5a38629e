"""Filter and flag leads by local arrival date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.clock import ReportClock, start_of_day
from leadflow.functions.periods import (
    date_labels,
    flow_period_label,
    period_conditions,
    previous_month_start,
)
from leadflow.functions.times import date_literal, local_date, utc_literal


def filter_by_arrival_date(
    facts: DataFrame, zone: str, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Filter to arrivals from `start_date` through the optional `end_date`, both inclusive.

    Uses the raw timestamp when available, because predicate pushdown can only skip old files
    when the filter is on a stored column.
    """

    def arrived_on_or_after(day: date) -> Column:
        if "first_contact_at" in facts.columns:
            return F.col("first_contact_at") >= utc_literal(start_of_day(day, zone))
        return F.col("d") >= date_literal(day)

    filtered = facts.where(arrived_on_or_after(start_date))
    return (
        filtered
        if end_date is None
        else filtered.where(~arrived_on_or_after(end_date + timedelta(days=1)))
    )


def filter_trailing_days(facts: DataFrame, clock: ReportClock, days: int) -> DataFrame:
    """Filter to arrivals in the last `days` days, including today. Future dates are also kept."""
    return filter_by_arrival_date(facts, clock.zone, clock.days_ago(days - 1))


def trailing_windows(
    facts: DataFrame, clock: ReportClock, window_lengths: Sequence[int]
) -> DataFrame:
    """Apply `filter_trailing_days` for several windows in one scan, identified by column `days`."""
    recent_facts = filter_trailing_days(facts, clock, max(window_lengths))
    exploded = recent_facts.withColumn("days", F.explode(F.lit(list(window_lengths))))
    return exploded.where(F.datediff(date_literal(clock.today), "d") < F.col("days"))


def period_flags(facts: DataFrame, clock: ReportClock) -> DataFrame:
    """Add a boolean flag for each of the five periods. All are false for null or future dates."""
    conditions = period_conditions(F.col("d"), date_literal(clock.today))
    return facts.withColumns(
        {
            name: F.coalesce(in_period, F.lit(False))
            for name, in_period in conditions.items()
        }
    )


def report_dates(runs: DataFrame, zone: str) -> DataFrame:
    """Return the distinct local dates (`as_of`) on which the report ran."""
    return runs.select(local_date(F.col("run_at"), zone).alias("as_of")).distinct()


def attach_as_of(daily_totals: DataFrame, dates: DataFrame) -> DataFrame:
    """Label each report date `as_of` and join it to the daily totals in its lookback period.

    The lookback is at most 62 days, so this is an equi-join on `d` with up to 62 rows per date.
    Days without leads are kept, with null totals.
    """
    as_of = F.col("as_of")
    labelled_dates = dates.withColumns(
        {**date_labels(as_of), "sankey_periodo": flow_period_label(as_of)}
    )
    date_spine = labelled_dates.withColumn(
        "d", F.explode(F.sequence(previous_month_start(as_of), as_of))
    )
    return date_spine.join(daily_totals, "d", "left")
