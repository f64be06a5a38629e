"""Daily lead volume: the report's trend, gap-filled time series and anomaly detection."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.clock import ReportClock
from leadflow.functions.measures import sum_measures
from leadflow.functions.numbers import zero_if_null
from leadflow.functions.periods import DAY_FORMAT, TREND_DAYS
from leadflow.functions.times import date_literal
from leadflow.operators.periods import filter_trailing_days

_TREND_MEASURES = ("leads", "ventas")

# Lags in days, so each date is compared with the same weekday in previous weeks.
_BASELINE_LAGS = (7, 14, 21)


def daily_trend(
    facts: DataFrame, clock: ReportClock, days: int = TREND_DAYS
) -> DataFrame:
    """Return lead and handoff counts for each recent day with data, with the date label `lbl`."""
    daily_counts = (
        filter_trailing_days(facts, clock, days)
        .groupBy("d")
        .agg(*sum_measures(_TREND_MEASURES))
    )
    return daily_counts.select(
        "d", F.date_format("d", DAY_FORMAT).alias("lbl"), *_TREND_MEASURES
    )


def source_series(facts: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return zero-filled daily leads and handoffs per source from `start_date` through `end_date`.

    A source whose leads are all outside the range gets a series of zeros. The result has one row
    per source and day regardless of lead volume, so downstream window partitions stay small.
    """
    date_bounds = date_literal(start_date), date_literal(end_date)
    day = F.when(F.col("d").between(*date_bounds), F.col("d")).alias("day")
    daily_counts = facts.groupBy("fuente", day).agg(
        F.struct(*sum_measures(_TREND_MEASURES)).alias("counts")
    )
    entries = F.collect_list(
        F.when(F.col("day").isNotNull(), F.struct("day", "counts"))
    )
    counts_by_source = daily_counts.groupBy("fuente").agg(
        F.map_from_entries(entries).alias("by_day")
    )
    counts = F.try_element_at("by_day", "d")
    return counts_by_source.withColumn("d", F.explode(F.sequence(*date_bounds))).select(
        "fuente",
        "d",
        *(zero_if_null(counts[name]).alias(name) for name in _TREND_MEASURES),
    )


def filled_daily_trend(facts: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return `source_series` with rolling seven-day and month-to-date lead totals, for charts.

    Both totals include days before `start_date` when their windows require it.
    """
    series = source_series(
        facts, min(start_date - timedelta(days=6), start_date.replace(day=1)), end_date
    )
    week_window = Window.partitionBy("fuente").orderBy("d").rowsBetween(-6, 0)
    mtd_window = Window.partitionBy("fuente", F.trunc("d", "month")).orderBy("d")
    rolling_totals = {
        "leads_7d": F.sum("leads").over(week_window),
        "leads_mtd": F.sum("leads").over(mtd_window),
    }
    return series.withColumns(rolling_totals).where(
        F.col("d") >= date_literal(start_date)
    )


def daily_volume_anomalies(
    facts: DataFrame,
    start_date: date,
    end_date: date,
    min_ratio: float = 2,
    min_difference: int = 3,
) -> DataFrame:
    """Find days when a source's leads rose or fell by a factor of `min_ratio`, e.g. in an outage.

    `baseline` is the median of the same weekday over the previous three weeks, so the first three
    weeks from `start_date` are only a warm-up period. `min_difference` suppresses noise from
    low-volume sources.
    """
    source_window = Window.partitionBy("fuente").orderBy("d")
    lagged_counts = F.array(
        *(F.lag("leads", days).over(source_window) for days in _BASELINE_LAGS)
    )
    series_with_baseline = (
        source_series(facts, start_date, end_date)
        .select(
            "fuente", "d", "leads", F.sort_array(lagged_counts)[1].alias("baseline")
        )
        .where(
            F.col("d") >= date_literal(start_date + timedelta(days=max(_BASELINE_LAGS)))
        )
    )
    leads = F.col("leads")
    baseline = F.col("baseline")
    direction = F.when(leads >= baseline * min_ratio, "spike").when(
        baseline >= leads * min_ratio, "drop"
    )
    return series_with_baseline.withColumn("direction", direction).where(
        F.col("direction").isNotNull() & (F.abs(leads - baseline) >= min_difference)
    )
