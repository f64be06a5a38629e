"""Lead volume models based on calendar patterns and ad spend."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.measures import total, sum_measures
from leadflow.functions.numbers import zero_if_null
from leadflow.functions.times import date_literal
from leadflow.operators.trends import source_series
from leadflow.storage.scratch import checkpoint

# A source's own weekday seasonality outweighs the global prior once a weekday has this many leads.
_PATTERN_PRIOR_LEADS = 200


def forecast_daily_leads(
    facts: DataFrame, first_day: date, train_until: date, days: int = 7
) -> DataFrame:
    """Return each source's `forecast` and `actual` leads for the `days` after `train_until`.

    The forecast is a linear trend times a weekday factor, fitted per source on all non-outlier
    days from `first_day` on. Small sources are shrunk towards the global weekday seasonality.
    """
    is_train = F.col("d") <= date_literal(train_until)
    daily = checkpoint(
        facts.groupBy("fuente", "d").agg(*sum_measures(("leads", "ventas")))
    )
    series = source_series(
        daily.join(daily.where(is_train), "fuente", "left_semi"),
        min(first_day, train_until),
        train_until + timedelta(days=days),
    )
    source_window = Window.partitionBy("fuente")
    weekday_window = Window.partitionBy("fuente", F.weekday("d"))
    observed, factor = F.col("seen"), F.col("factor")
    baseline_total = F.avg(observed).over(source_window) * F.count(observed).over(
        weekday_window
    )
    smoothed_total = (
        F.sum(observed).over(weekday_window)
        + F.col("common_factor") * _PATTERN_PRIOR_LEADS
    )
    with_seasonality = (
        series.join(_build_calendar_features(series, train_until), "d")
        .withColumn("seen", F.when(F.col("ordinary"), F.col("leads")))
        .withColumn("factor", smoothed_total / (baseline_total + _PATTERN_PRIOR_LEADS))
    )
    level = F.try_divide(observed, factor)
    day = F.datediff("d", date_literal(train_until))
    trend = (
        F.regr_intercept(level, day).over(source_window)
        + F.regr_slope(level, day).over(source_window) * day
    )
    expected = F.coalesce(trend * factor, F.avg(observed).over(source_window))
    forecast = F.greatest(expected, F.lit(0.0)).alias("forecast")
    return with_seasonality.select(
        "fuente", "d", forecast, F.col("leads").alias("actual")
    ).where(~is_train)


def spend_response_fit(
    campaigns: DataFrame, daily_spend: DataFrame, leads: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of weekly leads on weekly spend for each paid source.

    `slope` is the additional leads per unit of spend, or null if spend is constant. The fit is
    descriptive and does not establish causation: budgets are often seasonal.
    """
    paid_campaigns = campaigns.where(F.col("source").isNotNull()).select(
        "campaign_id", "source"
    )
    weekly_spend = (
        daily_spend.join(paid_campaigns, "campaign_id")
        .groupBy("source", F.trunc("spend_day", "week").alias("week"))
        .agg(F.sum("day_spend").cast("double").alias("spend"))
    )
    leads_by_week = leads.groupBy("source", F.trunc("d", "week").alias("week"))
    weekly_totals = weekly_spend.join(
        leads_by_week.agg(total("leads").alias("leads")), ["source", "week"], "left"
    )
    # Merging partial aggregates can give constant spend a tiny variance, and thus a huge slope.
    spend_varies = F.min("spend") < F.max("spend")
    return weekly_totals.groupBy("source").agg(
        F.count("*").alias("weeks"),
        F.when(spend_varies, F.regr_slope(zero_if_null("leads"), "spend")).alias(
            "slope"
        ),
        F.when(spend_varies, F.regr_intercept(zero_if_null("leads"), "spend")).alias(
            "intercept"
        ),
    )


def _build_calendar_features(series: DataFrame, train_until: date) -> DataFrame:
    """Flag non-outlier training days as `ordinary` and add the global weekday `common_factor`.

    Outliers (holidays, outages, spikes) deviate from the centred rolling median of the same weekday
    by more than noise explains. Days before the first lead are not `ordinary` either.
    """
    train_leads = F.when(F.col("d") <= date_literal(train_until), F.col("leads"))
    daily = series.groupBy("d").agg(F.sum(train_leads).alias("leads"))
    leads = F.col("leads")
    weekday_window = Window.partitionBy(F.weekday("d"))
    rolling_median = F.percentile(leads, 0.5).over(
        weekday_window.orderBy("d").rowsBetween(-3, 3)
    )
    tolerance = F.greatest(rolling_median / 2, 4 * F.sqrt(rolling_median + 1))
    has_started = F.sum(leads).over(Window.orderBy("d")) > 0
    flagged = daily.withColumn(
        "ordinary", has_started & (F.abs(leads - rolling_median) <= tolerance)
    )
    mean = F.avg(F.when(F.col("ordinary"), leads))
    common_factor = F.try_divide(
        mean.over(weekday_window), mean.over(Window.partitionBy())
    )
    return flagged.select("d", "ordinary", common_factor.alias("common_factor"))
